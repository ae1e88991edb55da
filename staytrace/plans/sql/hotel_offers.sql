-- uses: hotel_rows
SELECT * EXCLUDE (facts) FROM hotel_rows
