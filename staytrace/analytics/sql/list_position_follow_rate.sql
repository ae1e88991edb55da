-- uses: listings
SELECT list_position, count(*) AS listings, count(*) FILTER (is_followed) AS followed, followed / count(*) AS follow_rate
FROM listings
GROUP BY 1
