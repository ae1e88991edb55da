-- uses: messages
SELECT city_code, night, count(DISTINCT (dcx_id, seq_nb)) AS searches, count(DISTINCT dcx_id) AS conversations,
    count(DISTINCT (dcx_id, seq_nb)) FILTER (checkin = night) AS arrivals
FROM (
    SELECT *, checkin + CAST(unnest(range(nights)) AS INTEGER) AS night
    FROM messages
    WHERE is_request AND keyed AND known_city IS NOT NULL AND valid_stay
)
GROUP BY ALL
