-- uses: ingest_rented_archive
SELECT *, date_diff('second', start_time, end_time) AS held_seconds
FROM (
    SELECT seq, car_key, car_model, renter_name, date_time AS start_time,
        CASE WHEN lead(seq) OVER car IS NOT NULL THEN greatest(date_time, lead(date_time) OVER car) END AS end_time,
        CASE lead(is_reserved) OVER car WHEN true THEN 'replaced' WHEN false THEN 'released' ELSE 'open' END AS ending
    FROM ingest_rented_archive
    WINDOW car AS (PARTITION BY car_key ORDER BY seq)
    QUALIFY is_reserved
)
