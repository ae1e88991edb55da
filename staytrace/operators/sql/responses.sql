-- uses: messages
-- The responses, with their branch and their hotel and room pieces.
WITH cut AS (
    SELECT *,
        string_split(string_split(line, '</HotelStays>')[1], '</HotelStay>') AS hotel_cuts,
        string_split(coalesce(string_split(line, '<RoomStays')[2], ''), '</RoomStay>') AS room_cuts
    FROM messages
    WHERE is_response
)
SELECT *,
    EXISTS (FROM messages m WHERE m.is_single AND m.dcx_id = cut.dcx_id AND m.seq_nb = cut.seq_nb) AS answers_single,
    EXISTS (FROM messages m WHERE m.is_request AND m.dcx_id = cut.dcx_id AND m.seq_nb = cut.seq_nb) AS has_request,
    contains(line, '<RoomStays') AND contains(line, 'AvailabilityStatus="AvailableForSale"') AS sellable,
    contains(line, '<HotelStay') AND contains(line, '</HotelStays>') AND contains(line, 'TimeSpan') AS complete,
    hotel_cuts[1:list_max(list_transform(hotel_cuts, lambda piece, n: if(piece = '', 1, n)))] AS hotel_pieces,
    room_cuts[1:list_max(list_transform(room_cuts, lambda piece, n: if(piece = '', 1, n))) - 1] AS room_pieces
FROM cut
