-- uses: log_fields
-- The messages, with typed times and dates. Each known_* column is null where its field is not known.
SELECT *,
    CASE WHEN dcx_id NOT IN ('', 'noDCXid', 'not0_1_3') THEN dcx_id END AS known_conversation,
    CASE WHEN office_id NOT IN ('', 'noOfficeIdFound') THEN office_id END AS known_office,
    CASE WHEN property_id NOT IN ('', 'noPropertyIdFound') THEN property_id END AS known_property,
    nullif(city_code, 'noCityCodeFound') AS known_city,
    CASE WHEN is_booking THEN nullif(confirmation_number, 'NoConfirmationNumberFound') END AS known_confirmation,
    known_conversation IS NOT NULL AS keyed,
    CASE WHEN generate_time <> '1970-01-01 12:00:00' AND generate_time[1:4] <> '0000' AND generate_time[12:13] < '24'
        THEN try_cast(generate_time[1:10] || ' ' || generate_time[12:19] AS TIMESTAMP)
    END AS logged_at,
    logged_at IS NOT NULL AS timed,
    CAST(logged_at AS DATE) AS log_day,
    timed AND delivered_at > logged_at + INTERVAL 24 HOUR AS late,
    CASE WHEN checkin_date[1:4] <> '0000' THEN try_cast(checkin_date AS DATE) END AS checkin,
    CASE WHEN checkout_date[1:4] <> '0000' THEN try_cast(checkout_date AS DATE) END AS checkout,
    checkout - checkin AS nights,
    coalesce(nights BETWEEN 1 AND 365, false) AS valid_stay,
    checkin - log_day AS lead_days,
    CAST(nullif(guest_count, '-1') AS INTEGER) AS guests
FROM log_fields
WHERE is_message
