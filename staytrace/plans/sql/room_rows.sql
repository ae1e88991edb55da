-- uses: responses, extract_room_codes
-- The distinct rooms of all responses with rooms for sale, beside facts that follow from their columns.
SELECT DISTINCT dcx_id, seq_nb, office_id, organization, country, city_code, property_id, chain_code,
    checkin_date, checkin_dow, checkout_date, checkout_dow, sap_name, sap_type, sap_product, sign_value,
    booking_code, room_type, room_type_code, rate_code, generate_time,
    struct_pack(answers_single, has_request, keyed, timed, logged_at, checkin, checkout, valid_stay, lead_days) AS facts
FROM responses JOIN extract_room_codes USING (line_id)
