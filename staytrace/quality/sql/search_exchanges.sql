-- uses: messages
SELECT *,
    date_diff('second', requested_at, answered_at) AS wait_seconds,
    CASE WHEN requests > 0 AND responses > 0 THEN 'answered' WHEN requests > 0 THEN 'unanswered' ELSE 'orphan' END AS status
FROM (
    SELECT dcx_id, seq_nb,
        count(*) FILTER (is_request) AS requests,
        count(*) FILTER (is_response) AS responses,
        bool_or(is_single) AS is_single,
        min(logged_at) FILTER (is_request) AS requested_at,
        min(logged_at) FILTER (is_response) AS answered_at
    FROM messages
    WHERE keyed AND (is_request OR is_response)
    GROUP BY ALL
)
