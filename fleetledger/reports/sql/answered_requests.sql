-- uses: ingest_requests, reservation_decisions
SELECT r.*, d.outcome, d.outcome IN ('RESERVED', 'CANCELLED') AS was_accepted
FROM ingest_requests r LEFT JOIN reservation_decisions d ON d.cause = 'request' AND d.seq = r.seq
