-- uses: messages
SELECT l.file_name, count(*) AS lines, count(m.line_id) AS messages,
    count(*) FILTER (is_request) AS requests,
    count(*) FILTER (is_response) AS responses,
    count(*) FILTER (is_booking) AS booking_lines,
    min(logged_at) AS first_time, max(logged_at) AS last_time
FROM frontend_logs l LEFT JOIN messages m ON m.line_id = l.line_id
GROUP BY l.file_name
