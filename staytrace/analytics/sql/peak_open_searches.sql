-- uses: search_exchanges
WITH open_seconds AS (
    SELECT requested_at, unnest(generate_series(requested_at, answered_at, INTERVAL 1 SECOND)) AS moment
    FROM search_exchanges
    WHERE wait_seconds BETWEEN 0 AND 300
)
SELECT date_trunc('hour', moment) AS hour_start, CAST(sum(starting) AS BIGINT) AS started, max(waiting) AS peak_open,
    first(moment ORDER BY waiting DESC, moment) AS peak_at
FROM (SELECT moment, count(*) AS waiting, count(*) FILTER (moment = requested_at) AS starting FROM open_seconds GROUP BY 1)
GROUP BY 1
