-- uses: room_rows
SELECT * EXCLUDE (facts) FROM room_rows WHERE facts.answers_single
