-- uses: messages
SELECT DISTINCT dcx_id, booking_chain_code, confirmation_number, sap_name, sap_type, sap_product, sign_value, generate_time
FROM messages
WHERE is_booking
