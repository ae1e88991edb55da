-- uses: room_rows
SELECT * EXCLUDE (facts), if(facts.has_request, 'multi_request', 'no_request') AS cause
FROM room_rows
WHERE NOT facts.answers_single
