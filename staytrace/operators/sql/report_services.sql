SELECT report_id,
    coalesce(
        regexp_extract_all(line, '(SingleAvail|Pricing|MultiAvail|MultiSingle)(-sampling|-crawling)?')[1],
        'noServiceNameFound'
    ) AS service
FROM report_logs
