-- uses: messages
SELECT coalesce(CAST(log_day AS VARCHAR), 'unknown') AS request_day,
    if(is_single, 'isSingleRQ', 'isNotSingleRQ') AS request_kind,
    count(*) AS requests, count(*) FILTER (late) AS late_requests
FROM messages
WHERE is_request
GROUP BY ALL
