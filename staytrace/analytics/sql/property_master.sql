-- uses: offers
WITH seen AS (
    SELECT DISTINCT dcx_id, seq_nb, generate_time, logged_at, property_id,
        nullif(city_code, 'noCityCodeFound') AS city, nullif(chain_code, 'noChainCodeFound') AS chain
    FROM offers
    WHERE property_id NOT IN ('', 'noPropertyIdFound')
), counted AS (
    SELECT *, count(city) OVER (PARTITION BY property_id, city) AS city_votes,
        count(chain) OVER (PARTITION BY property_id, chain) AS chain_votes
    FROM seen
)
SELECT property_id, first(city ORDER BY city_votes DESC, city) AS city_code,
    first(chain ORDER BY chain_votes DESC, chain) AS chain_code,
    count(DISTINCT city) AS city_variants, count(DISTINCT chain) AS chain_variants, count(*) AS sightings,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM counted
GROUP BY 1
