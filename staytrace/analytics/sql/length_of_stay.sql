-- uses: offers
SELECT DISTINCT dcx_id, seq_nb, property_id, checkin_date, checkout_date, CAST(checkout - checkin AS INTEGER) AS nights
FROM offers
