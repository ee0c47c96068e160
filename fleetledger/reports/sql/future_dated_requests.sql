-- uses: ingest_requests, request_freshness
WITH fresh AS (
    SELECT r.*, lead(seq) OVER (PARTITION BY r.car_key ORDER BY seq) AS next_fresh_seq
    FROM ingest_requests r JOIN request_freshness USING (seq)
    WHERE is_fresh
    QUALIFY r.date_time > r.logged_at + INTERVAL 30 MINUTE
)
SELECT f.seq, f.car_key, f.user_name, f.date_time, f.logged_at, f.next_fresh_seq, count(r.seq) AS overruled_requests,
    count(DISTINCT r.user_name) AS overruled_users
FROM fresh f
LEFT JOIN ingest_requests r
    ON r.car_key = f.car_key AND r.seq > f.seq AND (f.next_fresh_seq IS NULL OR r.seq < f.next_fresh_seq)
GROUP BY ALL
