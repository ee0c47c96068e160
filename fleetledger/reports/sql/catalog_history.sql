-- uses: ingest_catalog
WITH compared AS (
    SELECT *, to_json([deleted::VARCHAR, car_model, is_reserved::VARCHAR, renter_name])::VARCHAR AS content,
        row_number() OVER (PARTITION BY car_key ORDER BY seq) AS step, count(*) OVER (PARTITION BY car_key) AS steps
    FROM ingest_catalog
), changes AS (
    SELECT * FROM compared QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY car_key ORDER BY seq)
)
SELECT car_key, count(*) FILTER (NOT deleted) OVER car AS version, car_model, is_reserved, renter_name,
    seq AS from_seq, logged_at AS valid_from, lead(seq) OVER car AS to_seq, lead(logged_at) OVER car AS valid_to,
    CASE lead(deleted) OVER car WHEN true THEN 'deleted' WHEN false THEN 'changed' ELSE 'open' END AS ending,
    coalesce(lead(step) OVER car, steps + 1) - step AS listings
FROM changes
WINDOW car AS (PARTITION BY car_key ORDER BY seq)
QUALIFY NOT deleted
