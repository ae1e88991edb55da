-- uses: messages
SELECT line_id, checkin_date, checkin_dow, checkout_date, checkout_dow FROM messages WHERE is_response
