-- uses: distinct_rows, sells
WITH looks AS (
    SELECT office_id, count(*) FILTER (request_kind = 'isSingleRQ') AS single,
        count(*) FILTER (request_kind = 'isNotSingleRQ') AS multi
    FROM distinct_rows
    GROUP BY ALL
), books AS (
    SELECT office_id, count(DISTINCT (chain_code, confirmation_number)) AS n FROM sells WHERE is_sale GROUP BY ALL
)
SELECT office_id, coalesce(single, 0) AS single_searches, coalesce(multi, 0) AS multi_searches, coalesce(n, 0) AS sales,
    (single_searches + multi_searches) / n AS looks_per_sale
FROM (SELECT office_id FROM looks UNION SELECT office_id FROM sells)
LEFT JOIN looks USING (office_id)
LEFT JOIN books USING (office_id)
WHERE office_id NOT IN ('', 'noOfficeIdFound')
