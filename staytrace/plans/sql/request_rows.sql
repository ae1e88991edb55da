-- uses: messages
SELECT line_id, dcx_id, seq_nb, guest_count, office_id, organization, country, sap_name, sap_type, sap_product,
    sign_value, generate_time, if(is_single, 'isSingleRQ', 'isNotSingleRQ') AS request_kind
FROM messages
WHERE is_request
