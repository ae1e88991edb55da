-- uses: responses
SELECT line_id, if(answers_single, 'single', 'multi') AS branch, has_request,
    CASE
        WHEN answers_single AND NOT sellable THEN 'not_sellable'
        WHEN answers_single AND len(room_pieces) = 0 THEN 'no_rooms'
        WHEN NOT answers_single AND NOT complete THEN 'incomplete'
        ELSE 'exported'
    END AS outcome,
    CAST(if(outcome = 'exported', len(if(answers_single, room_pieces, hotel_pieces)), 0) AS INTEGER) AS pieces
FROM responses
