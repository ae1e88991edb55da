-- uses: messages
WITH RECURSIVE mentions AS (
    SELECT DISTINCT dcx_id, booking_chain_code || ':' || confirmation_number AS booking
    FROM messages
    WHERE keyed AND known_confirmation IS NOT NULL
), reachable AS (
    SELECT dcx_id, dcx_id AS reached FROM mentions
    UNION
    SELECT r.dcx_id, b.dcx_id
    FROM reachable r JOIN mentions a ON a.dcx_id = r.reached JOIN mentions b ON b.booking = a.booking
)
SELECT r.dcx_id, min(reached) AS case_id, count(DISTINCT reached) AS case_conversations,
    count(DISTINCT booking) AS case_bookings
FROM reachable r JOIN mentions m ON m.dcx_id = r.reached
GROUP BY 1
