-- uses: responses
SELECT line_id, CAST(generate_subscripts(room_pieces, 1) AS INTEGER) AS position, unnest(room_pieces) AS room
FROM responses
WHERE sellable
