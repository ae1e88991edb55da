-- uses: room_offers, typed_reports
WITH wishes AS (
    SELECT DISTINCT dcx_id, seq_nb, unnest(codes) AS code FROM typed_reports WHERE dcx_id IS NOT NULL
), outcomes AS (
    SELECT code, bool_or(rate_code = code AND booking_code NOT IN ('', 'noBookingCodeFound')) AS met
    FROM wishes LEFT JOIN room_offers USING (dcx_id, seq_nb)
    GROUP BY dcx_id, seq_nb, code
)
SELECT code AS rate_code, count(*) AS requested, count(met) AS answered, count(*) FILTER (met) AS fulfilled,
    fulfilled / nullif(answered, 0) AS fulfilment
FROM outcomes
GROUP BY 1
