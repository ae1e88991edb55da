-- uses: distinct_messages
SELECT sap_type, coalesce(CAST(log_day AS VARCHAR), 'unknown') AS booking_day, count(*) AS attempts,
    count(*) - count(known_confirmation) AS unconfirmed, unconfirmed / attempts AS failure_rate
FROM distinct_messages
WHERE is_booking
GROUP BY 1, 2
