-- uses: room_offers, sells
WITH meanings AS (
    SELECT property_id, booking_code, room_type_code, rate_code, count(*) AS n
    FROM room_offers
    WHERE property_id NOT IN ('', 'noPropertyIdFound') AND booking_code NOT IN ('', 'noBookingCodeFound')
        AND room_type_code NOT IN ('', 'noRoomTypeFound') AND rate_code NOT IN ('', 'noRateCodeFound')
    GROUP BY ALL
), chosen AS (
    SELECT * EXCLUDE (n), CAST(sum(n) OVER entry AS BIGINT) AS offers, count(*) OVER entry AS meanings
    FROM meanings
    WINDOW entry AS (PARTITION BY property_id, booking_code)
    QUALIFY row_number() OVER (entry ORDER BY n DESC, room_type_code, rate_code) = 1
)
SELECT c.*, count(s.blob_id) AS sold,
    count(*) FILTER (s.product_code = c.room_type_code AND s.rate_code = c.rate_code) AS sold_alike
FROM chosen c LEFT JOIN sells s ON s.property_id = c.property_id AND s.booking_code = c.booking_code
GROUP BY ALL
