-- uses: explode_hotels
SELECT line_id, position,
    coalesce(regexp_extract_all(hotel, 'HotelCityCode="([A-Z]{3})"', 1)[1], 'noCityCodeFound') AS city_code,
    coalesce(regexp_extract_all(hotel, 'HotelCode="([A-Z0-9]*)"', 1)[1], 'noPropertyIdFound') AS property_id,
    coalesce(regexp_extract_all(hotel, 'ChainCode="([A-Z]{2})"', 1)[1], 'noChainCodeFound') AS chain_code
FROM explode_hotels
