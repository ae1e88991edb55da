-- uses: messages, typed_reports
WITH asked AS (
    SELECT dcx_id, seq_nb, count(*) AS n, min(known_office) AS log_office
    FROM messages
    WHERE is_request AND keyed
    GROUP BY ALL
), reported AS (
    SELECT dcx_id, seq_nb, count(*) AS n, min(office_id) FILTER (office_id NOT IN ('', 'noOfficeIdFound')) AS report_office
    FROM typed_reports
    WHERE dcx_id IS NOT NULL AND regexp_matches(service_name, '^(SingleAvail|MultiAvail|MultiSingle)')
    GROUP BY ALL
)
SELECT dcx_id, seq_nb, coalesce(asked.n, 0) AS requests, coalesce(reported.n, 0) AS reports, log_office, report_office,
    CASE
        WHEN reported.n IS NULL THEN 'log_only'
        WHEN asked.n IS NULL THEN 'report_only'
        WHEN log_office <> report_office THEN 'office_differs'
        ELSE 'matched'
    END AS status
FROM asked FULL JOIN reported USING (dcx_id, seq_nb)
