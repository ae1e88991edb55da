-- uses: typed_reports
SELECT CAST(reported_at AS DATE) AS report_day, service_name, coalesce(providers, '') AS providers, count(*) AS reports,
    list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95,
    list(seconds ORDER BY seconds)[(count(*) * 99 + 99) // 100] AS p99,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM typed_reports
WHERE seconds IS NOT NULL AND reported_at IS NOT NULL
GROUP BY 1, 2, 3
