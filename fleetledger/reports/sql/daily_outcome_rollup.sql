-- uses: reservation_decisions
SELECT ['day_model', 'day', NULL, 'total'][grouping(day, request_model) + 1] AS level, day, request_model,
    count(*) AS decisions,
    count(*) FILTER (outcome = 'RESERVED') AS reserved,
    count(*) FILTER (outcome = 'CANCELLED') AS cancelled,
    count(*) FILTER (outcome = 'NOT_RESERVED') AS not_reserved,
    count(*) FILTER (outcome = 'ALREADY_YOURS') AS already_yours,
    count(*) FILTER (outcome = 'HELD_BY_OTHER') AS held_by_other,
    count(*) FILTER (outcome = 'CANCEL_BY_OTHER') AS cancel_by_other,
    (decisions - reserved - cancelled) / decisions AS rejection_rate
FROM (SELECT *, logged_at::DATE AS day FROM reservation_decisions)
GROUP BY ROLLUP (day, request_model)
HAVING decisions > 0
