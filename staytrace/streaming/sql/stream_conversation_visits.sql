-- uses: messages
WITH paused AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY dcx_id ORDER BY logged_at) + INTERVAL 1800 SECOND AS after_pause
    FROM messages
    WHERE keyed AND timed AND NOT late
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY dcx_id ORDER BY logged_at) AS pauses FROM paused
)
SELECT dcx_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS messages,
    count(*) FILTER (is_single) AS single_requests, bool_or(is_single) AND count(known_confirmation) = 0 AS abandoned
FROM numbered
GROUP BY dcx_id, pauses
