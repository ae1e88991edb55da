-- uses: messages
SELECT line_id, booking_chain_code, confirmation_number FROM messages WHERE is_booking
