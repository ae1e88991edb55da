-- uses: messages, message_quarantine, blob_fields, blob_quarantine, offers, request_rows, reservation_state_upsert
WITH loaded AS (
    SELECT if(line_id IN (SELECT line_id FROM message_quarantine), 'rejected_messages', 'clean_messages') AS name, office_id
    FROM messages
    UNION ALL SELECT if(blob_id IN (SELECT blob_id FROM blob_quarantine), 'rejected_blobs', 'clean_blobs'), office_id
    FROM blob_fields
    UNION ALL SELECT if(timed AND valid_stay, 'typed_offers', 'rejected_offers'), office_id FROM offers WHERE answers_single
    UNION ALL SELECT 'hotel_offers', office_id FROM offers WHERE NOT answers_single
    UNION ALL SELECT 'requests', office_id FROM request_rows
    UNION ALL SELECT 'current_reservations', office_id FROM reservation_state_upsert
), tables AS (
    SELECT unnest(['clean_messages', 'rejected_messages', 'clean_blobs', 'rejected_blobs', 'typed_offers',
        'rejected_offers', 'requests', 'hotel_offers', 'current_reservations']) AS table_name
)
SELECT table_name, count(name) AS row_count,
    count(office_id) FILTER (office_id NOT IN ('', 'noOfficeIdFound')) AS with_office,
    count(DISTINCT office_id) FILTER (office_id NOT IN ('', 'noOfficeIdFound')) AS offices
FROM tables LEFT JOIN loaded ON name = table_name
GROUP BY table_name
