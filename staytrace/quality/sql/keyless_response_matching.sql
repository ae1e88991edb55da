-- uses: messages
SELECT r.line_id, q.line_id AS request_line_id, q.dcx_id, q.seq_nb, q.is_single,
    date_diff('second', q.logged_at, r.logged_at) AS wait_seconds
FROM (FROM messages WHERE is_response AND timed AND NOT keyed) r
LEFT JOIN (FROM messages WHERE is_request) q
    ON q.line_id <> r.line_id AND q.known_office = r.known_office AND q.sign_value = r.sign_value
    AND q.checkin_date = r.checkin_date AND q.checkout_date = r.checkout_date
    AND q.logged_at BETWEEN r.logged_at - INTERVAL 120 SECOND AND r.logged_at
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY q.logged_at DESC, q.line_id DESC) = 1
