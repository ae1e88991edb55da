-- uses: request_rows, offers, reservations
WITH sold AS (
    SELECT DISTINCT dcx_id, booking_chain_code || property_city || property_code AS property_id, booking_code, true AS booked
    FROM reservations
    WHERE booking_code NOT IN ('', 'noBookingCodeFound') AND property_id NOT IN ('', 'noPropertyIdFound')
), elements AS (
    SELECT dcx_id, seq_nb, struct_pack(generate_time, request_kind, office_id, sap_name, guest_count) AS request
    FROM request_rows
    UNION BY NAME
    SELECT dcx_id, seq_nb, struct_pack(property_id, chain_code, city_code, checkin_date, checkout_date,
        nights := CAST(checkout - checkin AS INTEGER)) AS hotel
    FROM offers WHERE NOT answers_single
    UNION BY NAME
    SELECT dcx_id, seq_nb, struct_pack(property_id, checkin_date, checkout_date, booking_code, room_type, room_type_code,
        rate_code, nights := CAST(checkout - checkin AS INTEGER), booked := booked IS NOT NULL) AS room
    FROM offers LEFT JOIN sold USING (dcx_id, property_id, booking_code) WHERE answers_single
)
SELECT dcx_id, seq_nb,
    coalesce(list(request ORDER BY request) FILTER (request IS NOT NULL), []) AS requests,
    coalesce(list(hotel ORDER BY hotel) FILTER (hotel IS NOT NULL), []) AS hotels,
    coalesce(list(room ORDER BY room) FILTER (room IS NOT NULL), []) AS rooms
FROM elements
WHERE dcx_id NOT IN ('', 'noDCXid', 'not0_1_3')
GROUP BY dcx_id, seq_nb
