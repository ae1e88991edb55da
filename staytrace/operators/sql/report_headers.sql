-- uses: report_sections
SELECT report_id, v[1] AS service_name, v[2] AS transaction_date, v[3] AS response_time, v[4] AS office_id,
    v[5] AS atid, v[6] AS channel, v[7] AS sub_channel, v[8] AS length_of_stay, v[9] AS checkin_date,
    v[10] AS occupancy, v[11] AS providers, v[12] AS requested_rate_codes, v[13] AS property_count
FROM (SELECT report_id, string_split(header, ',') AS v FROM report_sections)
