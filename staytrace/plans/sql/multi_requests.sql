-- uses: request_rows
SELECT * EXCLUDE (line_id) FROM request_rows WHERE request_kind = 'isNotSingleRQ'
