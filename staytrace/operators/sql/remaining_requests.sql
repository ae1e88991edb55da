-- uses: messages
SELECT line_id, line FROM messages WHERE is_request AND NOT is_single
