-- uses: reservations
SELECT nullif(COLUMNS(*), 'null')
FROM reservations
WHERE NOT contains(concat(property_city, property_code, office_id, booking_code, product_code, rate_code), ',')
