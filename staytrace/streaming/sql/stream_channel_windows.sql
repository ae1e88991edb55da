-- uses: messages
SELECT date_trunc('hour', logged_at) + to_minutes(15 * (minute(logged_at) // 15 - quarters_back)) AS window_start, sap_type,
    count(*) FILTER (is_request) AS requests,
    count(*) FILTER (is_response) AS responses,
    count(*) FILTER (is_booking) AS booking_lines
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM messages WHERE timed AND NOT late)
GROUP BY 1, 2
