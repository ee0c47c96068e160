-- uses: answered_requests
SELECT first_seq, max(seq) AS last_seq, car_key, user_name, date_time, count(*) AS sends,
    count(*) FILTER (seq > first_seq AND was_accepted) AS extra_accepted,
    count(*) FILTER (seq > first_seq AND NOT was_accepted) AS extra_rejected
FROM (
    SELECT *, min(seq) OVER (PARTITION BY car_key, car_model, date_time, user_name, required_action) AS first_seq
    FROM answered_requests
)
GROUP BY first_seq, car_key, user_name, date_time
HAVING sends > 1
