-- uses: answered_requests, reservation_decisions, car_state
SELECT u.*,
    (SELECT count(*) FROM reservation_decisions d
        WHERE cause = 'catalog' AND d.user_name IS NOT DISTINCT FROM u.user_name) AS catalog_decisions,
    (SELECT count(*) FROM car_state WHERE is_reserved AND renter_name IS NOT DISTINCT FROM u.user_name) AS cars_held
FROM (
    SELECT user_name, count(*) AS requests, count(DISTINCT car_key) AS cars, min(logged_at) AS first_seen,
        max(logged_at) AS last_seen, count(*) FILTER (was_accepted) AS accepted,
        count(*) FILTER (NOT was_accepted) AS rejected, count(*) FILTER (outcome IS NULL) AS unanswered
    FROM answered_requests
    GROUP BY user_name
) u
