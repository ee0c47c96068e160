-- uses: ingest_requests
SELECT *, date_time > prior_time AS is_fresh, greatest(date_diff('second', date_time, prior_time), 0) AS seconds_behind
FROM (
    SELECT seq, car_key, date_time, greatest(TIMESTAMP '1970-01-01', max(date_time) OVER earlier) AS prior_time
    FROM ingest_requests
    WINDOW earlier AS (PARTITION BY car_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
