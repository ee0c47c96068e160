-- uses: reservation_decisions, ingest_requests
WITH traced AS (
    SELECT d.*, r.seq AS request_seq, r.logged_at AS requested_at
    FROM (FROM reservation_decisions WHERE cause = 'catalog') d
    ASOF JOIN ingest_requests r ON d.car_key = r.car_key AND d.seq > r.seq
    UNION ALL
    SELECT *, seq, logged_at FROM reservation_decisions WHERE cause = 'request'
)
SELECT seq, car_key, user_name, outcome, request_seq, row_number() OVER attempts AS attempt,
    lag(outcome) OVER attempts AS previous_outcome,
    floor(date_diff('microsecond', requested_at, logged_at) / 1e6)::BIGINT AS age_seconds
FROM traced
WINDOW attempts AS (PARTITION BY request_seq ORDER BY seq)
QUALIFY cause = 'catalog'
