-- uses: responses
WITH cheapest AS (
    SELECT city_code, property_id, checkin,
        min(list_min(CAST(regexp_extract_all(room, '<Night Amount="([0-9]+(\.[0-9]+)?)"', 1) AS DOUBLE[]))) AS price
    FROM (SELECT *, unnest(room_pieces) AS room FROM responses)
    WHERE answers_single AND known_city IS NOT NULL AND known_property IS NOT NULL AND valid_stay
        AND contains(room, 'AvailabilityStatus="AvailableForSale"')
    GROUP BY ALL
)
SELECT city_code, CAST(date_trunc('week', checkin) AS DATE) AS arrival_week,
    count(DISTINCT property_id) AS hotels, count(*) AS quotes,
    list(price ORDER BY price)[(count(*) * 10 + 99) // 100] AS price_p10,
    list(price ORDER BY price)[(count(*) * 50 + 99) // 100] AS price_p50,
    list(price ORDER BY price)[(count(*) * 90 + 99) // 100] AS price_p90
FROM cheapest
WHERE price IS NOT NULL
GROUP BY 1, 2
