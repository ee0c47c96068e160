-- uses: join_catalog_changelog, feed_events
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, required_action IS NOT DISTINCT FROM 'RESERVE' AS reserves,
        row_number() OVER (PARTITION BY car_key ORDER BY seq, cause) AS step
    FROM join_catalog_changelog
), accepted AS (
    -- A free car accepts its next reserve, and a held one the next cancel by its renter.
    SELECT DISTINCT car_key, 0::BIGINT AS step, false AS held, NULL::VARCHAR AS renter FROM steps
    UNION ALL
    SELECT a.car_key, min(s.step), NOT a.held, CASE WHEN NOT a.held THEN arg_min_null(s.user_name, s.step) END
    FROM accepted a
    JOIN steps s ON s.car_key = a.car_key AND s.step > a.step AND s.reserves <> a.held
        AND (s.reserves OR s.user_name IS NOT DISTINCT FROM a.renter)
    GROUP BY a.car_key, a.held
)
SELECT s.cause, s.seq, s.car_key, e.logged_at,
    CASE
        WHEN a.step = s.step THEN if(s.reserves, 'RESERVED', 'CANCELLED')
        WHEN s.reserves THEN if(s.user_name IS NOT DISTINCT FROM a.renter, 'ALREADY_YOURS', 'HELD_BY_OTHER')
        ELSE if(a.held, 'CANCEL_BY_OTHER', 'NOT_RESERVED')
    END AS outcome,
    s.user_name, s.car_model AS request_model, source.car_model, a.renter AS renter_name,
    source.reserves AS is_reserved, coalesce(source.date_time, TIMESTAMP '2030-01-01') AS date_time
FROM steps s
ASOF JOIN accepted a ON s.car_key = a.car_key AND s.step >= a.step
LEFT JOIN steps source ON source.car_key = a.car_key AND source.step = a.step
JOIN feed_events e ON e.feed = s.cause AND e.seq = s.seq
