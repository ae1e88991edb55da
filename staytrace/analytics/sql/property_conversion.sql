-- uses: offers, sells
WITH shown AS (
    SELECT property_id, count(DISTINCT (dcx_id, seq_nb)) FILTER (NOT answers_single) AS listed,
        count(DISTINCT (dcx_id, seq_nb)) FILTER (answers_single) AS viewed
    FROM offers
    WHERE keyed
    GROUP BY ALL
), sold AS (
    SELECT property_id, count(DISTINCT (chain_code, confirmation_number)) AS n
    FROM sells
    WHERE is_sale AND property_city <> '' AND property_code <> ''
    GROUP BY ALL
)
SELECT property_id, coalesce(listed, 0) AS listings, coalesce(viewed, 0) AS views, coalesce(n, 0) AS sales,
    views / nullif(listings, 0) AS views_per_listing, sales / nullif(views, 0) AS sales_per_view
FROM shown FULL JOIN sold USING (property_id)
WHERE property_id NOT IN ('', 'noPropertyIdFound')
