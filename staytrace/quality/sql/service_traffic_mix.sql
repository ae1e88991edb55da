-- uses: log_fields, service_metadata
SELECT service_name, service_id, echo_token, count(*) AS lines, count(*) FILTER (is_message) AS messages,
    CAST(coalesce(sum(message_length), 0) AS BIGINT) AS declared_length,
    CAST(sum(length(line)) AS BIGINT) AS logged_length
FROM service_metadata JOIN log_fields USING (line_id)
GROUP BY ALL
