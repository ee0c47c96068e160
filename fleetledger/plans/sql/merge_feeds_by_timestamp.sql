-- uses: feed_events
SELECT *, row_number() OVER (PARTITION BY car_key ORDER BY merge_time, feed, seq) AS position
FROM (
    SELECT feed, seq, car_key, max(logged_at) OVER (PARTITION BY car_key, feed ORDER BY seq) AS merge_time
    FROM feed_events
)
