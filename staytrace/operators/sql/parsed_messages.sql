-- uses: messages
SELECT line_id, is_request, is_response, is_booking, is_single, simple_info, dcx_id, seq_nb,
    office_id, organization, country, sap_name, sap_type, sap_product, sign_value, generate_time
FROM messages
