-- uses: single_requests, multi_requests, room_offers, hotel_offers, booking_events
WITH exported AS (
    SELECT 'single_requests' AS output_name, to_json(struct_pack(*COLUMNS(* EXCLUDE (one, request_kind)))) AS cells
    FROM (SELECT 1 AS one) LEFT JOIN single_requests ON true
    UNION ALL
    SELECT 'multi_requests', to_json(struct_pack(*COLUMNS(* EXCLUDE (one, request_kind))))
    FROM (SELECT 1 AS one) LEFT JOIN multi_requests ON true
    UNION ALL
    SELECT 'room_offers', to_json(struct_pack(*COLUMNS(* EXCLUDE (one))))
    FROM (SELECT 1 AS one) LEFT JOIN room_offers ON true
    UNION ALL
    SELECT 'hotel_offers', to_json(struct_pack(*COLUMNS(* EXCLUDE (one))))
    FROM (SELECT 1 AS one) LEFT JOIN hotel_offers ON true
    UNION ALL
    SELECT 'booking_events', to_json(struct_pack(*COLUMNS(* EXCLUDE (one))))
    FROM (SELECT 1 AS one) LEFT JOIN booking_events ON true
), named AS (
    SELECT output_name, unnest(json_keys(cells)) AS field_name, unnest(json_extract_string(cells, '$.*')) AS cell
    FROM exported
), placeholders (of_field, placeholder) AS (
    VALUES ('dcx_id', 'noDCXid'), ('dcx_id', 'not0_1_3'), ('seq_nb', 'NoSeqNbFound'),
        ('generate_time', '1970-01-01 12:00:00'), ('office_id', 'noOfficeIdFound'),
        ('organization', 'noOrganizationFound'), ('country', 'noCountryFound'), ('sign_value', 'noSignValueFound'),
        ('sap_name', 'noSAPNameFound'), ('sap_type', 'noSAPTypeFound'), ('sap_product', 'noSAPProductFound'),
        ('guest_count', '-1'), ('checkin_date', 'noCheckinDateFound'), ('checkin_dow', 'noCheckinDayFound'),
        ('checkout_date', 'noCheckoutDateFound'), ('checkout_dow', 'noCheckoutDayFound'),
        ('city_code', 'noCityCodeFound'), ('property_id', 'noPropertyIdFound'), ('chain_code', 'noChainCodeFound'),
        ('booking_code', 'noBookingCodeFound'), ('room_type', 'noRoomTypeFound'), ('room_type_code', 'noRoomTypeFound'),
        ('rate_code', 'noRateCodeFound'), ('booking_chain_code', 'NoCCFound'),
        ('confirmation_number', 'NoConfirmationNumberFound')
)
SELECT output_name, field_name, count(cell) AS total_rows, count(placeholder) AS placeholder_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(DISTINCT cell) FILTER (cell <> '' AND placeholder IS NULL) AS known_values
FROM named LEFT JOIN placeholders ON of_field = field_name AND placeholder = cell
GROUP BY ALL
