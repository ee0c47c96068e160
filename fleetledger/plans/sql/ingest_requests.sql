-- uses: decoded_records
SELECT seq, car_key, logged_at, field['carModel'] AS car_model, date_time, field['userName'] AS user_name,
    field['requiredAction'] AS required_action
FROM decoded_records
WHERE feed = 'request' AND car_key IS NOT NULL AND date_time IS NOT NULL
