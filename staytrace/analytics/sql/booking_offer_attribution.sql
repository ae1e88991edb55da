-- uses: offers, sells
WITH booked AS (
    SELECT s.blob_id, m.dcx_id, s.property_id, s.booking_code, m.logged_at AS booked_at
    FROM sells s
    JOIN messages m ON m.confirmation_number = s.confirmation_number AND m.booking_chain_code = s.chain_code
    WHERE m.is_booking AND m.keyed AND m.timed
    QUALIFY row_number() OVER (PARTITION BY s.blob_id ORDER BY m.logged_at, m.dcx_id) = 1
)
SELECT b.blob_id, b.dcx_id, b.property_id, b.booked_at, o.seq_nb AS offer_seq_nb, o.logged_at AS offered_at,
    date_diff('second', o.logged_at, b.booked_at) AS seconds_to_book
FROM booked b
LEFT JOIN offers o
    ON o.dcx_id = b.dcx_id AND o.property_id = b.property_id AND o.booking_code = b.booking_code
    AND o.logged_at <= b.booked_at
QUALIFY row_number() OVER (PARTITION BY b.blob_id ORDER BY o.logged_at DESC, o.seq_nb) = 1
