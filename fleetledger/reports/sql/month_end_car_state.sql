-- uses: reservation_decisions
WITH dated AS (SELECT *, date_trunc('month', logged_at)::DATE AS logged_in FROM reservation_decisions)
SELECT month, car_key, seq, car_model, renter_name, is_reserved, date_time,
    count(*) FILTER (logged_in = month) OVER (PARTITION BY month, car_key) AS decisions_in_month
FROM (SELECT DISTINCT logged_in AS month FROM dated) JOIN dated ON logged_in <= month
QUALIFY row_number() OVER (PARTITION BY month, car_key ORDER BY seq DESC, cause DESC) = 1
