-- uses: sells, booking_events
WITH sold AS (
    SELECT chain_code, confirmation_number, count(*) AS n FROM sells WHERE is_sale GROUP BY ALL
), logged AS (
    SELECT booking_chain_code AS chain_code, confirmation_number, count(*) AS n
    FROM booking_events
    WHERE confirmation_number <> 'NoConfirmationNumberFound'
    GROUP BY ALL
)
SELECT chain_code, confirmation_number, coalesce(sold.n, 0) AS sell_blobs, coalesce(logged.n, 0) AS log_events,
    CASE
        WHEN sold.n > 0 AND logged.n > 0 THEN 'matched'
        WHEN sold.confirmation_number IN (SELECT confirmation_number FROM logged) THEN 'other_chain'
        WHEN logged.confirmation_number IN (SELECT confirmation_number FROM sold) THEN 'other_chain'
        WHEN sold.n > 0 THEN 'blob_only'
        ELSE 'log_only'
    END AS status
FROM sold FULL JOIN logged USING (chain_code, confirmation_number)
