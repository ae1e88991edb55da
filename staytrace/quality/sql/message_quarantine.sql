-- uses: messages
SELECT line_id, reason, file_name
FROM (
    SELECT line_id, file_name, unnest([
        CASE WHEN NOT keyed THEN 'no_key' END,
        CASE WHEN NOT timed THEN 'no_time' END,
        CASE WHEN known_office IS NULL THEN 'no_office' END,
        CASE WHEN is_request::INTEGER + is_response::INTEGER + is_booking::INTEGER > 1 THEN 'several_kinds' END,
        CASE WHEN (is_request OR is_response) AND NOT valid_stay THEN 'bad_stay' END,
        CASE WHEN is_response AND valid_stay AND (
            lower(nullif(checkin_dow, 'noCheckinDayFound')) <> lower(strftime(checkin, '%a'))
            OR lower(nullif(checkout_dow, 'noCheckoutDayFound')) <> lower(strftime(checkout, '%a'))
        ) THEN 'wrong_weekday' END,
        CASE WHEN is_response AND contains(line, '<RoomStays') AND NOT contains(line, '</RoomStays>') THEN 'cut_rooms' END,
        CASE WHEN is_response AND contains(line, '<HotelStay') AND NOT contains(line, '</HotelStays>') THEN 'cut_hotels' END,
        CASE WHEN is_booking AND known_confirmation IS NULL THEN 'no_confirmation' END
    ]) AS reason
    FROM messages
)
WHERE reason IS NOT NULL
