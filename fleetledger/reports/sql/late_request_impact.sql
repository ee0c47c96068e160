-- uses: answered_requests, last_request_changelog
SELECT seq, r.car_key, r.user_name, r.required_action AS asked_action, r.date_time AS asked_time,
    m.required_action AS applied_action, m.date_time AS applied_time, outcome, was_accepted IS TRUE AS state_changed
FROM answered_requests r JOIN last_request_changelog m USING (seq)
WHERE (r.required_action IS DISTINCT FROM 'RESERVE') <> (m.required_action IS DISTINCT FROM 'RESERVE')
