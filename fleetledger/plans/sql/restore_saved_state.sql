-- uses: decoded_records
WITH newest AS (
    SELECT * FROM decoded_records WHERE feed LIKE 'saved %'
    QUALIFY row_number() OVER (PARTITION BY feed, car_key ORDER BY seq DESC) = 1
)
SELECT car_key, c.seq IS NOT NULL AS listed, r.seq IS NOT NULL AS has_request, r.field['userName'] AS user_name,
    r.field['carModel'] AS request_model, r.date_time AS request_time, r.field['requiredAction'] AS required_action,
    s.seq IS NOT NULL AS has_state, s.field['carModel'] AS car_model, s.field['renterName'] AS renter_name,
    s.is_reserved, s.date_time, s.field['message'] AS message
FROM (FROM newest WHERE feed = 'saved catalog' AND is_json) c
FULL JOIN (FROM newest WHERE feed = 'saved last_request' AND date_time IS NOT NULL) r USING (car_key)
FULL JOIN (FROM newest WHERE feed = 'saved car_state' AND date_time IS NOT NULL) s USING (car_key)
