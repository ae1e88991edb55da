-- uses: messages
SELECT city_code, checkin AS checkin_date, count(*) AS requests_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_requests
FROM messages
WHERE is_request AND known_city IS NOT NULL AND valid_stay
GROUP BY 1, 2
QUALIFY requests_estimate * 500 >= total_requests
