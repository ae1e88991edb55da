-- Every line of the dump with its flat columns.
WITH repaired AS (
    SELECT *, replace(line, '""', '"') AS body FROM reservation_blobs
), checked AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which are not JSON.
    SELECT *,
        regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') AS lenient,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT lenient THEN body END AS doc
    FROM repaired
)
SELECT blob_id, delivered_at, line, doc, doc IS NOT NULL AS parsed,
    json_extract_string(doc, '$.chain_code') AS chain_code,
    json_extract_string(doc, '$.image.confirmation_number') AS confirmation_number,
    json_extract_string(doc, '$.property_city') AS property_city,
    json_extract_string(doc, '$.property_code') AS property_code,
    json_extract_string(doc, '$.image.originator.office_id') AS office_id,
    json_extract_string(doc, '$.image.distrib_history_status.transaction_type') AS transaction_type,
    json_extract_string(doc, '$.image.roomstay.booking_code') AS booking_code,
    json_extract_string(doc, '$.image.roomstay.product.code') AS product_code,
    json_extract_string(doc, '$.image.roomstay.rate_plan.code') AS rate_code,
    json_extract_string(doc, '$.image.distrib_history_status.changed_at') AS changed_at
FROM checked
