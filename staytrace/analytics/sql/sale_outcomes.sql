-- uses: messages, sells
WITH histories AS (
    SELECT chain_code, confirmation_number, list(b.transaction_type) AS kinds
    FROM sells JOIN blob_fields b USING (chain_code, confirmation_number)
    WHERE is_sale
    GROUP BY ALL
)
SELECT h.chain_code, h.confirmation_number,
    CASE
        WHEN list_contains(kinds, 'cancel ') THEN 'cancelled'
        WHEN list_contains(kinds, 'modify ') THEN 'modified'
        ELSE 'sold'
    END AS outcome,
    logged_at AS booked_at, dcx_id, sap_name, sap_type
FROM histories h
LEFT JOIN (FROM messages WHERE timed) m
    ON m.booking_chain_code = h.chain_code AND m.known_confirmation = h.confirmation_number
QUALIFY row_number() OVER (PARTITION BY h.chain_code, h.confirmation_number ORDER BY logged_at, line_id) = 1
