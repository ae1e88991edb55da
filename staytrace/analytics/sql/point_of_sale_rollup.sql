-- uses: messages
SELECT CAST(depth AS INTEGER) AS depth, if(depth >= 1, country, '*') AS country,
    if(depth >= 2, organization, '*') AS organization, if(depth >= 3, office_id, '*') AS office_id,
    count(*) AS requests, count(*) FILTER (is_single) AS single_requests,
    count(DISTINCT known_conversation) AS conversations, avg(guests) AS mean_guests
FROM (SELECT *, unnest(range(4)) AS depth FROM messages WHERE is_request)
GROUP BY 1, 2, 3, 4
