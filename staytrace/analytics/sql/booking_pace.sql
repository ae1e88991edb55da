-- uses: blob_fields
WITH versions AS (
    SELECT *, CAST(try_cast(changed_at AS TIMESTAMP) AS DATE) AS changed_on,
        json_extract_string(doc, '$.image.roomstay.start_date') AS start_date,
        json_extract_string(doc, '$.image.roomstay.nights') AS nights
    FROM blob_fields
    WHERE chain_code <> '' AND confirmation_number <> '' AND transaction_type IN ('sell   ', 'modify ', 'cancel ')
        AND regexp_full_match(changed_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND changed_at[1:4] <> '0000'
        AND changed_at[12:13] < '24' AND changed_on IS NOT NULL
), spans AS (
    SELECT *, lead(changed_on) OVER (PARTITION BY chain_code, confirmation_number ORDER BY changed_at, blob_id) AS replaced_on
    FROM versions
), held AS (
    SELECT property_city, changed_on, replaced_on,
        try_cast(start_date AS DATE) + CAST(unnest(range(try_cast(nights AS INTEGER))) AS INTEGER) AS night
    FROM spans
    WHERE transaction_type <> 'cancel ' AND property_city <> ''
        AND regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date[1:4] <> '0000'
        AND regexp_full_match(nights, '\d+') AND try_cast(nights AS INTEGER) BETWEEN 1 AND 365
), moves AS (
    SELECT property_city, night, as_of, CAST(sum(change) AS BIGINT) AS pickup
    FROM (SELECT *, unnest([changed_on, replaced_on]) AS as_of, unnest([1, -1]) AS change FROM held)
    WHERE as_of IS NOT NULL AND night <= DATE '9999-12-31'
    GROUP BY ALL
)
SELECT property_city, night, as_of,
    CAST(sum(pickup) OVER (PARTITION BY property_city, night ORDER BY as_of) AS BIGINT) AS rooms, pickup
FROM moves
WHERE pickup <> 0
