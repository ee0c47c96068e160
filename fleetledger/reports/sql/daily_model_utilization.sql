-- uses: measured_rentals
WITH days AS (
    SELECT *, unnest(generate_series(date_trunc('day', start_time)::TIMESTAMP, measured_to, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT *, count(DISTINCT car_key) OVER (PARTITION BY car_model) AS fleet_cars FROM measured_rentals)
), pieces AS (
    SELECT *,
        date_diff('second', greatest(start_time, midnight), least(measured_to, midnight + INTERVAL 1 DAY)) AS length
    FROM days
)
SELECT midnight::DATE AS day, car_model, sum(length)::BIGINT AS held_seconds, count(*) AS rentals,
    count(DISTINCT car_key) AS cars, fleet_cars, sum(length) / (86400 * fleet_cars) AS utilization
FROM pieces
WHERE length > 0
GROUP BY midnight, car_model, fleet_cars
