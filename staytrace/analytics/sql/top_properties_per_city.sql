-- uses: messages
SELECT city_code, week_start,
    CAST(row_number() OVER (PARTITION BY city_code, week_start ORDER BY conversations DESC, property_id) AS INTEGER) AS place,
    property_id, conversations
FROM (
    SELECT city_code, CAST(date_trunc('week', log_day) AS DATE) AS week_start, property_id,
        count(DISTINCT dcx_id) AS conversations
    FROM messages
    WHERE is_single AND keyed AND timed AND known_city IS NOT NULL AND known_property IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
