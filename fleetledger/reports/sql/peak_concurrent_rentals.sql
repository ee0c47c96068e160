-- uses: rental_periods
WITH scoped AS (
    SELECT 'model' AS scope, car_model, seq, start_time, end_time FROM rental_periods
    UNION ALL
    SELECT 'fleet', NULL, seq, start_time, end_time FROM rental_periods
)
SELECT a.scope, a.car_model, count(*) AS peak_rentals, a.start_time AS peak_time
FROM scoped a
JOIN scoped b ON a.scope = b.scope AND a.car_model IS NOT DISTINCT FROM b.car_model
    AND b.start_time <= a.start_time AND (b.end_time IS NULL OR b.end_time > a.start_time)
GROUP BY a.scope, a.car_model, a.seq, a.start_time
QUALIFY row_number() OVER (PARTITION BY a.scope, a.car_model ORDER BY count(*) DESC, a.start_time) = 1
