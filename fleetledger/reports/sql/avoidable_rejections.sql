-- uses: ingest_catalog, reservation_decisions
WITH rejected AS (
    SELECT d.seq, d.car_key, d.user_name, c.car_model
    FROM reservation_decisions d ASOF JOIN ingest_catalog c ON d.car_key = c.car_key AND d.seq >= c.seq
    WHERE d.cause = 'request' AND d.outcome = 'HELD_BY_OTHER'
), listings AS (
    SELECT *, lead(seq) OVER (PARTITION BY car_key ORDER BY seq) AS next_seq FROM ingest_catalog
), alike AS (
    SELECT r.*, l.car_key AS other
    FROM rejected r
    JOIN listings l ON l.car_model IS NOT DISTINCT FROM r.car_model AND NOT l.deleted AND l.seq <= r.seq
        AND coalesce(r.seq < l.next_seq, true)
), states AS (
    SELECT car_key, seq, arg_max_null(is_reserved, cause) AS held FROM reservation_decisions GROUP BY ALL
)
SELECT a.seq, a.car_key, a.user_name, a.car_model, count(*) AS listed_cars,
    count(*) FILTER (held IS NOT true) AS free_cars, free_cars > 0 AS avoidable
FROM alike a ASOF LEFT JOIN states s ON a.other = s.car_key AND a.seq >= s.seq
GROUP BY a.seq, a.car_key, a.user_name, a.car_model
