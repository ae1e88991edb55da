-- uses: distinct_messages
SELECT office_id, count(*) AS requests, max(burst) AS peak_requests,
    first(logged_at ORDER BY burst DESC, logged_at) AS peak_at,
    count(DISTINCT (log_day, hour(logged_at))) AS active_hours
FROM (
    SELECT *, count(*) OVER (PARTITION BY office_id ORDER BY logged_at RANGE INTERVAL 59 SECOND PRECEDING) AS burst
    FROM distinct_messages
    WHERE is_request AND timed AND known_office IS NOT NULL
)
GROUP BY 1
