-- uses: decoded_records
SELECT seq, car_key, logged_at, field['carModel'] AS car_model, field['renterName'] AS renter_name, is_reserved,
    date_time
FROM decoded_records
WHERE feed = 'rented' AND is_reserved IS NOT NULL AND date_time IS NOT NULL
