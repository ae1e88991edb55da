-- uses: messages
SELECT coalesce(node, 'unknown') AS node, CAST(delivered_at AS DATE) AS delivery_day, count(*) AS messages,
    count(*) FILTER (line_id > first_copy) AS repeats,
    count(*) FILTER (late) AS late_messages,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_lag_seconds
FROM (
    SELECT *, min(line_id) OVER (PARTITION BY line) AS first_copy,
        date_diff('second', logged_at, date_trunc('second', delivered_at)) AS delay
    FROM messages
)
GROUP BY 1, 2
