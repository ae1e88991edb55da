-- uses: messages
WITH timely AS (
    FROM messages WHERE keyed AND timed AND NOT late
), asked AS (
    FROM timely WHERE is_request QUALIFY row_number() OVER (PARTITION BY dcx_id, seq_nb ORDER BY logged_at, line_id) = 1
)
SELECT dcx_id, seq_nb, logged_at AS requested_at, office_id
FROM asked q
WHERE NOT EXISTS (
    FROM timely r
    WHERE r.is_response AND r.dcx_id = q.dcx_id AND r.seq_nb = q.seq_nb
        AND r.logged_at BETWEEN q.logged_at AND q.logged_at + INTERVAL 30 SECOND
)
