-- uses: answered_requests, feed_events, reservation_decisions
WITH linked AS (
    SELECT feed, seq, bool_or(feed = 'catalog') OVER car AS was_listed, lead(feed) OVER car AS next_feed,
        lead(seq) OVER car AS next_seq
    FROM feed_events
    WHERE deleted IS NOT TRUE
    WINDOW car AS (PARTITION BY car_key ORDER BY seq, feed)
)
SELECT r.seq, r.car_key, r.user_name, if(was_listed, 'delisted', 'unknown_car') AS reason,
    CASE next_feed WHEN 'request' THEN 'superseded' WHEN 'catalog' THEN 'decided' ELSE 'waiting' END AS fate,
    next_seq, d.outcome
FROM answered_requests r
JOIN linked l ON l.feed = 'request' AND l.seq = r.seq
LEFT JOIN (FROM reservation_decisions WHERE cause = 'catalog') d ON d.cause = next_feed AND d.seq = next_seq
WHERE r.outcome IS NULL
