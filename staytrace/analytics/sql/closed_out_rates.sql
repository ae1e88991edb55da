-- uses: responses
SELECT property_id, checkin AS checkin_date, count(*) AS responses, count(*) FILTER (NOT sellable) AS denied,
    CAST(sum(len(room_pieces)) AS BIGINT) AS rooms,
    CAST(sum(len(list_filter(room_pieces, lambda room: contains(room, 'AvailabilityStatus="ClosedOut"')))) AS BIGINT)
        AS closed_rooms,
    closed_rooms / nullif(rooms, 0) AS closed_share
FROM (SELECT DISTINCT ON (line) * FROM responses)
WHERE answers_single AND contains(line, '<RoomStays') AND contains(line, '</RoomStays>')
    AND known_property IS NOT NULL AND valid_stay
GROUP BY 1, 2
