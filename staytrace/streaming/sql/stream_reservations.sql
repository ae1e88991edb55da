-- uses: reservation_rows
SELECT * FROM reservation_rows
