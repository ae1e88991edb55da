-- uses: offers
WITH members AS (
    SELECT dcx_id, city_code, checkin_date, property_id, count(*) OVER (PARTITION BY property_id) AS trips
    FROM offers
    WHERE answers_single AND keyed AND city_code <> 'noCityCodeFound' AND checkin_date <> 'noCheckinDateFound'
        AND property_id NOT IN ('', 'noPropertyIdFound')
    GROUP BY 1, 2, 3, 4
), rivals AS (
    SELECT a.property_id, b.property_id AS rival_id, count(*) AS shared_trips,
        count(*) / (a.trips + b.trips - count(*)) AS overlap
    FROM members a JOIN members b USING (dcx_id, city_code, checkin_date)
    WHERE a.property_id <> b.property_id
    GROUP BY a.property_id, b.property_id, a.trips, b.trips
)
SELECT property_id,
    CAST(row_number() OVER (PARTITION BY property_id ORDER BY shared_trips DESC, overlap DESC, rival_id) AS INTEGER) AS place,
    rival_id, shared_trips, overlap
FROM rivals
QUALIFY place <= 5
