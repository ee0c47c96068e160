-- uses: reservation_decisions
SELECT r.seq, r.car_key, r.user_name,
    CASE WHEN n.seq IS NULL THEN 'none' WHEN n.car_key = r.car_key THEN 'same_car' ELSE 'other_car' END AS result,
    n.car_key AS next_car_key, n.request_model AS next_model,
    date_diff('microsecond', r.logged_at, n.logged_at) // 1000000 AS wait_seconds
FROM (FROM reservation_decisions WHERE cause = 'request' AND outcome = 'HELD_BY_OTHER' AND user_name IS NOT NULL) r
LEFT JOIN (FROM reservation_decisions WHERE outcome = 'RESERVED') n
    ON n.user_name = r.user_name AND n.logged_at > r.logged_at AND n.logged_at <= r.logged_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY n.logged_at, n.seq, n.cause) = 1
