-- uses: messages
SELECT line_id, is_single FROM messages WHERE is_request
