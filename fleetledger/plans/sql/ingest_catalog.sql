-- uses: decoded_records
SELECT seq, car_key, logged_at, payload IS NULL AS deleted, field['carModel'] AS car_model, is_reserved,
    field['renterName'] AS renter_name
FROM decoded_records
WHERE feed = 'catalog' AND car_key IS NOT NULL AND (payload IS NULL OR is_json)
