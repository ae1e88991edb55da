-- uses: reservation_rows
SELECT * EXCLUDE (blob_id) FROM reservation_rows
