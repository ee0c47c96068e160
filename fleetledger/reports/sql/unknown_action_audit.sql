-- uses: answered_requests, request_freshness
SELECT required_action, count(*) AS requests, count(DISTINCT user_name) AS users,
    count(*) FILTER (is_fresh) AS fresh_requests, count(*) FILTER (is_fresh AND outcome = 'CANCELLED') AS cancellations,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM answered_requests JOIN request_freshness USING (seq)
WHERE required_action IS NULL OR required_action NOT IN ('RESERVE', 'CANCEL_RESERVATION')
GROUP BY required_action
