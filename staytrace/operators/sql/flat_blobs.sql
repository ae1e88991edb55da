-- uses: blob_fields
SELECT * EXCLUDE (delivered_at, line, doc, changed_at) FROM blob_fields
