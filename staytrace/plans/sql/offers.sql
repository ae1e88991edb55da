-- uses: room_rows, hotel_rows
-- The rows of both offer exports; answers_single marks the room offers.
SELECT * EXCLUDE (facts), unnest(facts) FROM room_rows WHERE facts.answers_single
UNION ALL BY NAME
SELECT * EXCLUDE (facts), unnest(facts) FROM hotel_rows
