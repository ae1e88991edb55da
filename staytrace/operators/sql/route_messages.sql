-- uses: messages
SELECT line_id, is_request, is_response, is_booking FROM messages
