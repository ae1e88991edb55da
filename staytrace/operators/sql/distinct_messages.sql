-- uses: messages
SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_id) = 1
