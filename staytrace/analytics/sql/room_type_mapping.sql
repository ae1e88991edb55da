-- uses: room_offers
WITH ballots AS (
    SELECT chain_code, regexp_replace(room_type, '[[:space:]*]', '', 'g') AS clean_type, room_type_code AS code,
        count(DISTINCT property_id) AS n
    FROM room_offers
    WHERE chain_code <> 'noChainCodeFound' AND property_id NOT IN ('', 'noPropertyIdFound')
        AND clean_type NOT IN ('', 'noRoomTypeFound') AND room_type_code NOT IN ('', 'noRoomTypeFound')
    GROUP BY ALL
)
SELECT chain_code, clean_type, first(code ORDER BY n DESC, code) AS room_type_code, CAST(sum(n) AS BIGINT) AS votes,
    count(*) AS candidates, max(n) / sum(n) AS confidence
FROM ballots
GROUP BY 1, 2
