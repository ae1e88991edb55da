-- uses: room_offers, hotel_offers
SELECT 'room' AS offer_kind, * FROM room_offers
UNION ALL BY NAME
SELECT 'hotel' AS offer_kind, * FROM hotel_offers
