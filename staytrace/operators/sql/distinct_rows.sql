-- uses: request_rows
SELECT DISTINCT * EXCLUDE (line_id) FROM request_rows
