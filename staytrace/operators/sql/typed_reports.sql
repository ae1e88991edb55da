-- uses: report_headers
-- The report headers with their key (null unless known), their time, their seconds and their rate codes.
SELECT report_headers.*,
    string_split(regexp_extract(line, '\[PFX:[[:space:]]([0-9a-zA-Z#$:\-/]*)\]', 1), ':') AS prefix,
    CASE WHEN len(prefix) = 3 AND prefix[2] NOT IN ('', 'noDCXid') THEN prefix[2] END AS dcx_id,
    prefix[3] AS seq_nb,
    CASE WHEN regexp_full_match(response_time, '[0-9]+(\.[0-9]+)?') THEN CAST(response_time AS DOUBLE) END AS seconds,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}-[0-9]{6}') AND transaction_date[1:4] <> '0000'
        THEN try_strptime(transaction_date, '%Y%m%d-%H%M%S')
    END AS reported_at,
    list_sort(list_distinct(list_filter(string_split(requested_rate_codes, '-'), lambda code: code <> ''))) AS codes
FROM report_headers JOIN report_logs USING (report_id)
