-- uses: responses
WITH rooms AS (
    SELECT *, unnest(room_pieces) AS room
    FROM responses
    WHERE answers_single AND timed AND known_property IS NOT NULL AND valid_stay
), states AS (
    SELECT property_id, checkin, checkout, regexp_extract(room, 'RoomTypeCode="([A-Z0-9*]*)"', 1) AS code, logged_at,
        bool_or(contains(room, 'AvailabilityStatus="AvailableForSale"')) AS is_open
    FROM rooms
    WHERE code <> ''
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY property_id, checkin, checkout, code ORDER BY logged_at)
        - row_number() OVER (PARTITION BY property_id, checkin, checkout, code, is_open ORDER BY logged_at) AS island
    FROM states
)
SELECT property_id, checkin AS checkin_date, checkout AS checkout_date, code AS room_type_code,
    min(logged_at) AS valid_from,
    lead(min(logged_at)) OVER (PARTITION BY property_id, checkin, checkout, code ORDER BY min(logged_at)) AS valid_to,
    is_open, count(*) AS observations
FROM islands
GROUP BY property_id, checkin, checkout, code, is_open, island
