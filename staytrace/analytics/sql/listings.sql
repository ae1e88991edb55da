-- uses: responses, extract_property
-- Each known hotel in the first list of each search, and whether it was asked for within half an hour.
WITH lists AS (
    FROM responses
    WHERE keyed AND timed AND complete AND NOT answers_single
    QUALIFY row_number() OVER (PARTITION BY dcx_id, seq_nb ORDER BY line_id) = 1
)
SELECT h.property_id, h.position AS list_position,
    EXISTS (
        FROM messages q
        WHERE q.is_single AND q.dcx_id = l.dcx_id AND q.property_id = h.property_id
            AND q.logged_at BETWEEN l.logged_at AND l.logged_at + INTERVAL 1800 SECOND
    ) AS is_followed
FROM lists l JOIN extract_property h USING (line_id)
WHERE h.property_id NOT IN ('', 'noPropertyIdFound')
