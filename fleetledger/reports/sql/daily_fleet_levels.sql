-- uses: feed_events, ingest_catalog, reservation_decisions
WITH days AS (
    SELECT DISTINCT logged_at::DATE AS day FROM feed_events
), listings AS (
    SELECT day, car_key, NOT arg_max(deleted, seq) AS listed
    FROM days JOIN ingest_catalog ON logged_at::DATE <= day
    GROUP BY day, car_key
), holds AS (
    SELECT day, car_key, last(is_reserved ORDER BY seq, cause) AS held
    FROM days JOIN reservation_decisions ON logged_at::DATE <= day
    GROUP BY day, car_key
)
SELECT day, count(*) FILTER (listed) AS listed_cars, count(*) FILTER (held) AS held_cars,
    count(*) FILTER (listed AND held IS NOT TRUE) AS free_cars,
    count(*) FILTER (held AND listed IS NOT TRUE) AS stranded_cars
FROM days LEFT JOIN (FROM listings FULL JOIN holds USING (day, car_key)) USING (day)
GROUP BY day
