-- uses: blob_fields
SELECT blob_id,
    CASE
        WHEN NOT parsed THEN 'unparsable'
        WHEN coalesce(confirmation_number, '') = '' THEN 'no_confirmation'
        WHEN coalesce(transaction_type, '') = '' THEN 'no_transaction_type'
        WHEN lower(trim(transaction_type, ' ')) = 'sell' AND transaction_type <> 'sell   ' THEN 'irregular_sell'
        WHEN contains(concat(property_city, property_code, office_id, booking_code, product_code, rate_code), ',')
            THEN 'comma_in_value'
    END AS reason,
    line
FROM blob_fields
WHERE reason IS NOT NULL
