-- uses: messages
SELECT line_id, generate_time FROM messages
