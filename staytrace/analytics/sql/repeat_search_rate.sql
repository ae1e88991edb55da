-- uses: distinct_messages
WITH spaced AS (
    SELECT chain_code, date_diff('second', lag(logged_at) OVER alike, logged_at) AS pause
    FROM distinct_messages
    WHERE is_single AND timed AND known_property IS NOT NULL AND valid_stay
    WINDOW alike AS (PARTITION BY chain_code, property_id, checkin_date, checkout_date, guest_count ORDER BY logged_at)
)
SELECT chain_code, window_seconds, count(*) AS searches, count(*) FILTER (pause <= window_seconds) AS repeats,
    repeats / searches AS repeat_share
FROM (SELECT *, unnest([60, 900, 3600, 86400]) AS window_seconds FROM spaced)
GROUP BY 1, 2
