-- Every line of the front-end log with its kinds and text fields.
WITH found AS (
    SELECT *,
        string_split(regexp_extract_all(line, '\[PFX:[[:space:]]([0-9a-zA-Z#$:\-/]*)\]', 1)[1], ':') AS prefix,
        regexp_extract(line, '<SAP[[:space:]][A-Za-z0-9[:space:]"=_\-$#/]*/>') AS sap
    FROM frontend_logs
)
SELECT line_id, file_name, delivered_at, node, line,
    contains(line, '<name>OTA_HotelAvailRQ</name>') AS is_request,
    contains(line, '<name>OTA_HotelAvailRS</name>') AS is_response,
    contains(line, 'HBTLCR') AS is_booking,
    is_booking OR (
        (is_request OR is_response) AND contains(line, 'id="OTA2011B_APD"') AND contains(line, 'EchoToken="MultiSingle"')
    ) AS is_message,
    is_request AND len(string_split(line, '<HotelRef')) = 2 AND len(string_split(line, 'HotelCode=')) = 2 AS is_single,
    CASE WHEN prefix IS NULL THEN 'noSimpleInfo' WHEN len(prefix) IN (1, 3) THEN prefix[1] ELSE 'not0_1_3' END AS simple_info,
    CASE WHEN prefix IS NULL OR len(prefix) = 1 THEN 'noDCXid' WHEN len(prefix) = 3 THEN prefix[2] ELSE 'not0_1_3' END AS dcx_id,
    CASE WHEN len(prefix) = 3 THEN prefix[3] ELSE 'NoSeqNbFound' END AS seq_nb,
    coalesce(
        replace(regexp_extract_all(line, '[0-9]{4}/[0-9]{2}/[0-9]{2}[[:space:]][0-9]{2}:[0-9]{2}:[0-9]{2}')[1], '/', '-'),
        '1970-01-01 12:00:00'
    ) AS generate_time,
    coalesce(regexp_extract_all(line, '<OFFICEID VALUE="([A-Za-z0-9\-]*)"', 1)[1], 'noOfficeIdFound') AS office_id,
    coalesce(regexp_extract_all(line, '<ORGANIZATION VALUE="([A-Za-z0-9\-]*)"', 1)[1], 'noOrganizationFound') AS organization,
    coalesce(regexp_extract_all(line, '<COUNTRY VALUE="([A-Za-z0-9\-]*)"', 1)[1], 'noCountryFound') AS country,
    coalesce(regexp_extract_all(line, '<SIGN VALUE="([A-Za-z0-9_\-$#/]*)"/>', 1)[1], 'noSignValueFound') AS sign_value,
    coalesce(regexp_extract_all(sap, 'NAME="([A-Za-z0-9_\-$#/]*)"', 1)[1], 'noSAPNameFound') AS sap_name,
    coalesce(regexp_extract_all(sap, 'TYPE="([A-Za-z0-9_\-$#/]*)"', 1)[1], 'noSAPTypeFound') AS sap_type,
    coalesce(regexp_extract_all(sap, 'PRODUCT="([A-Za-z0-9_\-$#/]*)"', 1)[1], 'noSAPProductFound') AS sap_product,
    coalesce(regexp_extract_all(line, 'Count="([0-9]{1,2})"/>', 1)[1], '-1') AS guest_count,
    coalesce(regexp_extract_all(line, 'Start="([0-9]{4}-[0-9]{2}-[0-9]{2})"', 1)[1], 'noCheckinDateFound') AS checkin_date,
    coalesce(regexp_extract_all(line, 'End="([0-9]{4}-[0-9]{2}-[0-9]{2})"', 1)[1], 'noCheckoutDateFound') AS checkout_date,
    coalesce(regexp_extract_all(line, 'StartDateWindow DOW="([A-Za-z]{3})"', 1)[1], 'noCheckinDayFound') AS checkin_dow,
    coalesce(regexp_extract_all(line, 'EndDateWindow DOW="([A-Za-z]{3})"', 1)[1], 'noCheckoutDayFound') AS checkout_dow,
    coalesce(regexp_extract_all(line, 'HotelCityCode="([A-Z]{3})"', 1)[1], 'noCityCodeFound') AS city_code,
    coalesce(regexp_extract_all(line, 'HotelCode="([A-Z0-9]*)"', 1)[1], 'noPropertyIdFound') AS property_id,
    coalesce(regexp_extract_all(line, 'ChainCode="([A-Z]{2})"', 1)[1], 'noChainCodeFound') AS chain_code,
    coalesce(regexp_extract_all(line, 'RCI\+([0-9A-Z]{2,3}):[0-9A-Z]{8,}:', 1)[1], 'NoCCFound') AS booking_chain_code,
    coalesce(
        regexp_extract_all(line, 'RCI\+[0-9A-Z]{2,3}:([0-9A-Z]{8,}):', 1)[1], 'NoConfirmationNumberFound'
    ) AS confirmation_number
FROM found
