-- uses: blob_fields
SELECT chain_code, confirmation_number, property_city, property_code, office_id, transaction_type,
    booking_code, product_code, rate_code, changed_at, blob_id
FROM blob_fields
WHERE chain_code <> '' AND confirmation_number <> ''
QUALIFY row_number() OVER (PARTITION BY chain_code, confirmation_number ORDER BY changed_at DESC NULLS LAST, blob_id DESC) = 1
