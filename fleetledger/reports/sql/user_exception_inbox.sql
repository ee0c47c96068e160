-- uses: parse_exception_archive
SELECT user_name, (row_number() OVER (PARTITION BY user_name ORDER BY logged_at DESC, seq DESC))::INT AS position,
    seq, car_key, logged_at, outcome, request_model, count(*) OVER (PARTITION BY user_name) AS total_rejections
FROM parse_exception_archive
WHERE user_name IS NOT NULL
QUALIFY position <= 10
