-- uses: messages
SELECT line_id, line FROM messages
