-- uses: decoded_records
SELECT *, reason NOT IN ('null_key', 'null_payload') AS fatal
FROM (
    SELECT feed, seq, car_key, payload, logged_at,
        CASE
            WHEN car_key IS NULL THEN 'null_key'
            WHEN payload IS NULL THEN CASE WHEN feed = 'request' THEN 'null_payload' END
            WHEN NOT is_json THEN 'bad_json'
            WHEN feed = 'catalog' THEN NULL
            WHEN field['dateTime'] IS NULL THEN 'missing_time'
            WHEN date_time IS NULL THEN 'bad_time'
        END AS reason
    FROM decoded_records
    WHERE feed IN ('request', 'catalog')
)
WHERE reason IS NOT NULL
