-- uses: quarantine_records, reservation_decisions
WITH records AS (
    SELECT 'request' AS feed, seq, logged_at::DATE AS day, count(*) AS deliveries FROM car_requests GROUP BY ALL
    UNION ALL
    SELECT 'catalog', seq, logged_at::DATE, count(*) FROM car_catalog GROUP BY ALL
)
SELECT r.feed, day, sum(deliveries)::BIGINT AS raw_rows, sum(deliveries - 1)::BIGINT AS copies,
    count(*) FILTER (NOT fatal) AS skipped, count(*) FILTER (fatal) AS bad,
    count(*) FILTER (outcome IN ('RESERVED', 'CANCELLED')) AS accepted,
    count(*) FILTER (outcome NOT IN ('RESERVED', 'CANCELLED')) AS rejected,
    count(*) FILTER (fatal IS NULL AND outcome IS NULL) AS silent
FROM records r
LEFT JOIN quarantine_records q ON q.feed = r.feed AND q.seq = r.seq
LEFT JOIN reservation_decisions d ON d.cause = r.feed AND d.seq = r.seq
GROUP BY r.feed, day
