-- uses: distinct_messages
SELECT country, sap_type, count(*) AS requests,
    CAST(list(lead_days ORDER BY lead_days)[(count(*) * 10 + 99) // 100] AS INTEGER) AS lead_p10,
    CAST(list(lead_days ORDER BY lead_days)[(count(*) * 50 + 99) // 100] AS INTEGER) AS lead_p50,
    CAST(list(lead_days ORDER BY lead_days)[(count(*) * 90 + 99) // 100] AS INTEGER) AS lead_p90,
    avg(nights) AS mean_nights,
    count(*) FILTER (dayname(checkin) IN ('Friday', 'Saturday')) / count(*) AS weekend_share
FROM distinct_messages
WHERE is_request AND timed AND valid_stay
GROUP BY 1, 2
