-- uses: messages
SELECT line_id, office_id, organization, country, sign_value FROM messages
