-- uses: room_offers
WITH catalogue AS (
    SELECT DISTINCT chain_code, booking_code, room_type, room_type_code, rate_code,
        regexp_replace(room_type, '[[:space:]]', '', 'g') AS tight_type
    FROM room_offers
    WHERE chain_code <> 'noChainCodeFound' AND booking_code NOT IN ('', 'noBookingCodeFound')
        AND room_type NOT IN ('', 'noRoomTypeFound') AND room_type_code NOT IN ('', 'noRoomTypeFound')
        AND rate_code NOT IN ('', 'noRateCodeFound')
)
SELECT chain_code, CAST(length(booking_code) AS INTEGER) AS code_length,
    CAST(if(tight_type = '', 0, strpos(booking_code, tight_type)) AS INTEGER) AS room_type_at,
    CAST(strpos(booking_code, room_type_code) AS INTEGER) AS room_code_at,
    CAST(strpos(booking_code, rate_code) AS INTEGER) AS rate_at,
    count(*) AS products, count(*) / sum(count(*)) OVER (PARTITION BY chain_code) AS chain_share
FROM catalogue
GROUP BY 1, 2, 3, 4, 5
