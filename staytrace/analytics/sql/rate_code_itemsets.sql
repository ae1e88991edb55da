-- uses: typed_reports
WITH RECURSIVE filled AS (
    SELECT codes FROM typed_reports WHERE len(codes) > 0
), subsets AS (
    SELECT codes, [unnest(codes)] AS items FROM filled
    UNION ALL
    SELECT codes, list_append(items, unnest(list_filter(codes, lambda code: code > items[-1]))) FROM subsets
)
SELECT array_to_string(items, '-') AS rate_codes, CAST(len(items) AS INTEGER) AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(*) FROM filled) AS support
FROM subsets
GROUP BY items
HAVING count(*) * 100 >= (SELECT count(*) FROM filled)
