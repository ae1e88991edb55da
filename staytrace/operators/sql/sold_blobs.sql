-- uses: flat_blobs
SELECT * EXCLUDE (parsed) FROM flat_blobs WHERE transaction_type = 'sell   '
