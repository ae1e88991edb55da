-- uses: sells, booking_events
SELECT blob_id, dcx_id, booking_chain_code, property_city, property_code, office_id, booking_code, product_code,
    rate_code, sap_name, sap_type, sap_product, sign_value, generate_time
FROM sells JOIN booking_events USING (confirmation_number)
