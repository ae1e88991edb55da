-- uses: responses, extract_property
-- The distinct hotels of multi responses, beside facts that follow from their columns.
SELECT DISTINCT dcx_id, seq_nb, office_id, organization, country, h.city_code, h.property_id, h.chain_code,
    checkin_date, checkin_dow, checkout_date, checkout_dow, sap_name, sap_type, sap_product, sign_value, generate_time,
    struct_pack(answers_single, has_request, keyed, timed, logged_at, checkin, checkout, valid_stay, lead_days) AS facts
FROM responses JOIN extract_property h USING (line_id)
WHERE NOT answers_single
