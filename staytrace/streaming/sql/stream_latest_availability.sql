-- uses: responses
SELECT property_id, checkin AS checkin_date, checkout AS checkout_date, line_id, logged_at AS observed_at,
    CAST(len(room_pieces) AS INTEGER) AS rooms,
    CAST(len(list_filter(room_pieces, lambda room: contains(room, 'AvailabilityStatus="AvailableForSale"'))) AS INTEGER)
        AS open_rooms
FROM responses
WHERE timed AND contains(line, '<RoomStays') AND contains(line, '</RoomStays>') AND known_property IS NOT NULL AND valid_stay
QUALIFY row_number() OVER (PARTITION BY property_id, checkin, checkout ORDER BY logged_at DESC, line_id DESC) = 1
