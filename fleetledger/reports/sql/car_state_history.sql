-- uses: reservation_decisions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY car_key ORDER BY seq, cause) AS step,
        count(*) OVER (PARTITION BY car_key) AS steps
    FROM reservation_decisions
)
SELECT car_key, row_number() OVER car AS version, seq, car_model, renter_name, is_reserved, date_time AS valid_from,
    lead(date_time) OVER car AS valid_to, coalesce(lead(step) OVER car - 1, steps) - step AS rejections
FROM numbered
WHERE outcome IN ('RESERVED', 'CANCELLED')
WINDOW car AS (PARTITION BY car_key ORDER BY step)
