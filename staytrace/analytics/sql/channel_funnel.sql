-- uses: messages
WITH steps AS (
    SELECT *, first_value(sap_name) OVER (PARTITION BY dcx_id ORDER BY logged_at, line_id) AS channel,
        min(logged_at) FILTER (is_request AND NOT is_single) OVER (PARTITION BY dcx_id) AS listed_at
    FROM messages
    WHERE keyed AND timed
), viewings AS (
    SELECT *, min(logged_at) FILTER (is_single AND logged_at >= listed_at) OVER (PARTITION BY dcx_id) AS viewed_at FROM steps
)
SELECT channel AS sap_name, count(DISTINCT dcx_id) AS conversations,
    count(DISTINCT dcx_id) FILTER (listed_at IS NOT NULL) AS listed,
    count(DISTINCT dcx_id) FILTER (viewed_at IS NOT NULL) AS viewed,
    count(DISTINCT dcx_id) FILTER (known_confirmation IS NOT NULL AND logged_at >= viewed_at) AS booked,
    count(DISTINCT dcx_id) FILTER (known_confirmation IS NOT NULL) AS booked_any
FROM viewings
GROUP BY 1
