-- uses: published_records, reservation_decisions
SELECT destination, logged_at::DATE AS day, count(*) AS records, count(DISTINCT p.car_key) AS cars,
    min(seq) AS first_seq, max(seq) AS last_seq, sum(strlen(payload))::BIGINT AS payload_bytes
FROM published_records p JOIN reservation_decisions USING (cause, seq)
GROUP BY ALL
