-- uses: single_requests, multi_requests, room_offers, hotel_offers, reservations
SELECT folder, array_to_string(list_transform(cells, lambda cell: coalesce(cell, 'null')), ',') AS line
FROM (
    SELECT 'singleAvailRQ' AS folder, list_value(*COLUMNS(*)) AS cells FROM single_requests
    UNION ALL SELECT 'multiAvailRQ', list_value(*COLUMNS(*)) FROM multi_requests
    UNION ALL SELECT 'singleAvailRS', list_value(*COLUMNS(*)) FROM room_offers
    UNION ALL SELECT 'multiSingleRS', list_value(*COLUMNS(*)) FROM hotel_offers
    UNION ALL SELECT 'df_reserv', list_value(*COLUMNS(*)) FROM reservations
)
