-- uses: reservation_decisions
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY users DESC, rejections DESC, car_key))::INT AS rank,
    car_key, users, rejections
FROM (
    SELECT date_trunc('week', logged_at)::DATE AS week, car_key, count(DISTINCT user_name) AS users,
        count(*) AS rejections
    FROM reservation_decisions
    WHERE cause = 'request' AND outcome = 'HELD_BY_OTHER'
    GROUP BY ALL
)
QUALIFY rank <= 20
