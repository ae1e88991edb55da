-- uses: messages
WITH singles AS (
    SELECT dcx_id, seq_nb, CAST(delivered_at AS DATE) AS asked_on FROM messages WHERE is_single
), judged AS (
    SELECT line_id, CAST(delivered_at AS DATE) AS delivery_day, count(asked_on) > 0 AS single,
        bool_or(asked_on = CAST(delivered_at AS DATE)) AS same_day,
        bool_or(asked_on < CAST(delivered_at AS DATE)) AS earlier
    FROM messages LEFT JOIN singles USING (dcx_id, seq_nb)
    WHERE is_response
    GROUP BY 1, 2
)
SELECT delivery_day, count(*) AS responses,
    count(*) FILTER (single) AS single_responses,
    count(*) FILTER (NOT same_day) AS misrouted,
    count(*) FILTER (NOT same_day AND earlier) AS request_earlier,
    count(*) FILTER (NOT same_day AND NOT earlier) AS request_later
FROM judged
GROUP BY ALL
