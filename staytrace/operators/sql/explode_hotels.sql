-- uses: responses
SELECT line_id, CAST(generate_subscripts(hotel_pieces, 1) AS INTEGER) AS position, unnest(hotel_pieces) AS hotel
FROM responses
WHERE complete
