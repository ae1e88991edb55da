-- uses: messages
SELECT line_id, guest_count FROM messages WHERE is_request
