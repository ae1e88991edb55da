-- uses: flat_blobs, booking_events
SELECT * EXCLUDE (parsed) FROM flat_blobs JOIN booking_events USING (confirmation_number)
