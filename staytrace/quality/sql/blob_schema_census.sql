-- uses: blob_fields
WITH RECURSIVE members AS (
    SELECT blob_id, delivered_at, CAST(NULL AS VARCHAR) AS path, CAST(doc AS JSON) AS content FROM blob_fields WHERE parsed
    UNION ALL
    SELECT blob_id, delivered_at, concat_ws('.', path, unnest(json_keys(content))), unnest(json_extract(content, '$.*'))
    FROM members
    WHERE json_type(content) = 'OBJECT'
)
SELECT path,
    CASE coalesce(json_type(content), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT blob_id) AS blobs, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
