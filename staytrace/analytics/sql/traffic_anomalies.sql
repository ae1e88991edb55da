-- uses: messages
WITH daily AS (
    SELECT organization, log_day, count(*) AS n
    FROM messages
    WHERE is_request AND timed AND organization NOT IN ('', 'noOrganizationFound')
    GROUP BY ALL
), reported AS (
    SELECT log_day FROM (SELECT DISTINCT log_day FROM daily) QUALIFY lag(log_day, 7) OVER (ORDER BY log_day) = log_day - 7
), compared AS (
    SELECT organization, request_day, CAST(sum(if(log_day = request_day, n, 0)) AS BIGINT) AS requests,
        sum(if(request_day - log_day BETWEEN 1 AND 7, n, 0)) / 7 AS baseline
    FROM (SELECT *, unnest((SELECT list(log_day) FROM reported)) AS request_day FROM daily)
    GROUP BY 1, 2
)
SELECT *,
    CASE
        WHEN requests >= 10 AND requests > 3 * baseline THEN 'spike'
        WHEN baseline >= 10 AND baseline > 3 * requests THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM compared
