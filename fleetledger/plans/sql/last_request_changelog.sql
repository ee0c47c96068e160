-- uses: ingest_requests, request_freshness
SELECT own.seq, own.car_key, own.car_model, coalesce(fresh.date_time, TIMESTAMP '1970-01-01') AS date_time,
    own.user_name, fresh.required_action
FROM (
    SELECT seq, max(seq) FILTER (is_fresh) OVER (PARTITION BY car_key ORDER BY seq) AS fresh_seq FROM request_freshness
) marks
JOIN ingest_requests own ON own.seq = marks.seq
LEFT JOIN ingest_requests fresh ON fresh.seq = marks.fresh_seq
