-- uses: blob_fields
SELECT *,
    chain_code || property_city || property_code AS property_id,
    coalesce(chain_code <> '' AND confirmation_number <> '', false) AS is_sale
FROM blob_fields
WHERE transaction_type = 'sell   '
