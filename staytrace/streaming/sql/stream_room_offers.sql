-- uses: room_offers
SELECT * FROM room_offers
