-- uses: distinct_messages
WITH paused AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY office_id, sign_value ORDER BY logged_at) + INTERVAL 1800 SECOND
        AS after_pause
    FROM distinct_messages
    WHERE timed AND known_office IS NOT NULL AND sign_value NOT IN ('', 'noSignValueFound')
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY office_id, sign_value ORDER BY logged_at) AS pauses FROM paused
)
SELECT office_id, sign_value, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS messages,
    count(*) FILTER (is_request) AS requests, count(DISTINCT known_conversation) AS conversations,
    count(DISTINCT known_confirmation) AS confirmations
FROM numbered
GROUP BY office_id, sign_value, pauses
