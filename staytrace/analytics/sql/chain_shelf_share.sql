-- uses: hotel_offers, sells
WITH listed AS (
    SELECT city_code, chain_code, count(*) AS n
    FROM hotel_offers
    WHERE city_code <> 'noCityCodeFound' AND chain_code <> 'noChainCodeFound'
    GROUP BY ALL
), sold AS (
    SELECT property_city AS city_code, chain_code, count(DISTINCT confirmation_number) AS n
    FROM sells
    WHERE is_sale AND property_city <> ''
    GROUP BY ALL
)
SELECT city_code, chain_code, coalesce(listed.n, 0) AS listings, coalesce(sold.n, 0) AS sales,
    listings / sum(listed.n) OVER (PARTITION BY city_code) AS listing_share,
    sales / sum(sold.n) OVER (PARTITION BY city_code) AS sales_share
FROM listed FULL JOIN sold USING (city_code, chain_code)
