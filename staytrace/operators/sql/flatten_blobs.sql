-- uses: flat_blobs
SELECT * EXCLUDE (blob_id, parsed) FROM flat_blobs
