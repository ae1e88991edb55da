SELECT line_id,
    try_cast(coalesce(regexp_extract_all(line, 'Len=([0-9]*)', 1)[1], '0') AS INTEGER) AS message_length,
    coalesce(regexp_extract_all(line, '<name>([A-Za-z0-9_]*)</name></Service>', 1)[1], 'noServiceNameFound') AS service_name,
    coalesce(regexp_extract_all(line, '[[:space:]]id="([A-Z0-9_]*)"><name>', 1)[1], 'noServiceIdFound') AS service_id,
    coalesce(
        regexp_extract_all(line, '[[:space:]]EchoToken="([A-Za-z0-9_]*)"[[:space:]]', 1)[1], 'noEchoTokenFound'
    ) AS echo_token
FROM frontend_logs
