-- uses: explode_rooms
SELECT line_id, position,
    coalesce(regexp_extract_all(room, 'BookingCode="([a-zA-Z0-9.#*:]*)"', 1)[1], 'noBookingCodeFound') AS booking_code,
    coalesce(regexp_extract_all(room, 'RoomType="([A-Z0-9*[:space:]]*)"', 1)[1], 'noRoomTypeFound') AS room_type,
    coalesce(regexp_extract_all(room, 'RoomTypeCode="([A-Z0-9*]*)"', 1)[1], 'noRoomTypeFound') AS room_type_code,
    coalesce(regexp_extract_all(room, 'RatePlanCode="([A-Z0-9]*)"', 1)[1], 'noRateCodeFound') AS rate_code
FROM explode_rooms
