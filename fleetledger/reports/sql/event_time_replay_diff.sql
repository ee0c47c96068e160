-- uses: answered_requests, filter_accepted, car_state
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT car_key, user_name, required_action IS NOT DISTINCT FROM 'RESERVE' AS reserves,
        row_number() OVER (PARTITION BY car_key ORDER BY date_time, seq) AS step
    FROM answered_requests
    WHERE outcome IS NOT NULL
), accepted AS (
    SELECT DISTINCT car_key, 0::BIGINT AS step, false AS held, NULL::VARCHAR AS renter FROM steps
    UNION ALL
    SELECT a.car_key, min(s.step), NOT a.held, CASE WHEN NOT a.held THEN arg_min_null(s.user_name, s.step) END
    FROM accepted a
    JOIN steps s ON s.car_key = a.car_key AND s.step > a.step AND s.reserves <> a.held
        AND (s.reserves OR s.user_name IS NOT DISTINCT FROM a.renter)
    GROUP BY a.car_key, a.held
), replay AS (
    SELECT car_key, count(*) - 1 AS replay_accepted, arg_max(held, step) AS replay_held,
        arg_max_null(renter, step) AS replay_renter
    FROM accepted
    GROUP BY car_key
)
SELECT replay.*, (SELECT count(*) FROM filter_accepted a WHERE a.car_key = replay.car_key) AS actual_accepted,
    is_reserved IS TRUE AS actual_held, renter_name AS actual_renter,
    replay_held <> actual_held OR replay_renter IS DISTINCT FROM actual_renter AS differs
FROM replay JOIN car_state USING (car_key)
