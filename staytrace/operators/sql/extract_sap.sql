-- uses: messages
SELECT line_id, sap_name, sap_type, sap_product FROM messages
