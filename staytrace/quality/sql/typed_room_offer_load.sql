-- uses: offers
SELECT nullif(nullif(dcx_id, 'noDCXid'), 'not0_1_3') AS dcx_id,
    nullif(seq_nb, 'NoSeqNbFound') AS seq_nb,
    nullif(office_id, 'noOfficeIdFound') AS office_id,
    nullif(organization, 'noOrganizationFound') AS organization,
    nullif(country, 'noCountryFound') AS country,
    nullif(city_code, 'noCityCodeFound') AS city_code,
    nullif(property_id, 'noPropertyIdFound') AS property_id,
    nullif(chain_code, 'noChainCodeFound') AS chain_code,
    checkin AS checkin_date,
    nullif(checkin_dow, 'noCheckinDayFound') AS checkin_dow,
    checkout AS checkout_date,
    nullif(checkout_dow, 'noCheckoutDayFound') AS checkout_dow,
    nullif(sap_name, 'noSAPNameFound') AS sap_name,
    nullif(sap_type, 'noSAPTypeFound') AS sap_type,
    nullif(sap_product, 'noSAPProductFound') AS sap_product,
    nullif(sign_value, 'noSignValueFound') AS sign_value,
    nullif(booking_code, 'noBookingCodeFound') AS booking_code,
    nullif(room_type, 'noRoomTypeFound') AS room_type,
    nullif(room_type_code, 'noRoomTypeFound') AS room_type_code,
    nullif(rate_code, 'noRateCodeFound') AS rate_code,
    logged_at AS generate_time,
    CAST(lead_days AS INTEGER) AS lead_days
FROM offers
WHERE answers_single AND timed AND valid_stay
