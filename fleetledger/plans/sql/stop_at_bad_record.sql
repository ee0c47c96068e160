-- uses: decoded_records, quarantine_records, reservation_decisions
WITH marked AS (
    SELECT r.feed, r.seq, q.reason, q.fatal, d.outcome,
        count(*) FILTER (q.fatal) OVER (ORDER BY r.seq, r.feed) AS fatal_so_far
    FROM decoded_records r
    LEFT JOIN quarantine_records q ON q.feed = r.feed AND q.seq = r.seq
    LEFT JOIN reservation_decisions d ON d.cause = r.feed AND d.seq = r.seq
    WHERE r.feed IN ('request', 'catalog')
)
SELECT feed, count(seq) AS records, count(seq) FILTER (fatal_so_far = 0) AS processed,
    count(seq) FILTER (fatal_so_far > 0) AS pending, count(seq) FILTER (fatal) AS fatal_records,
    count(outcome) FILTER (fatal_so_far = 0) AS decisions, min(seq) FILTER (fatal AND fatal_so_far = 1) AS stop_seq,
    min(reason) FILTER (fatal AND fatal_so_far = 1) AS stop_reason
FROM (VALUES ('request'), ('catalog')) AS feeds(feed) LEFT JOIN marked USING (feed)
GROUP BY feed
