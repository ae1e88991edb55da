-- uses: sells
SELECT chain_code, count(DISTINCT confirmation_number) AS sales,
    count(DISTINCT confirmation_number) FILTER (b.transaction_type = 'modify ') AS modified,
    count(DISTINCT confirmation_number) FILTER (b.transaction_type = 'cancel ') AS cancelled,
    cancelled / sales AS cancel_rate
FROM sells JOIN blob_fields b USING (chain_code, confirmation_number)
WHERE is_sale
GROUP BY 1
