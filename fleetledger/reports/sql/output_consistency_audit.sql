-- uses: ingest_rented_archive, parse_exception_archive
SELECT * FROM (
    SELECT 'rented' AS feed, r.seq, r.car_key,
        CASE
            WHEN p.seq IS NULL AND NOT r.is_reserved THEN 'no_prior'
            WHEN r.is_reserved = p.is_reserved THEN 'same_flag'
            WHEN r.date_time <= p.date_time THEN 'time_not_rising'
        END AS finding,
        p.seq AS prior_seq
    FROM ingest_rented_archive r ASOF LEFT JOIN ingest_rented_archive p ON r.car_key = p.car_key AND r.seq > p.seq
    UNION ALL
    SELECT 'exception', e.seq, e.car_key,
        CASE
            WHEN outcome = 'UNPARSED' THEN 'unparsed'
            WHEN p.seq IS NULL THEN CASE WHEN outcome <> 'NOT_RESERVED' THEN 'no_prior' END
            WHEN (outcome = 'NOT_RESERVED') = p.is_reserved THEN 'wrong_flag'
            WHEN outcome = 'ALREADY_YOURS' AND e.user_name IS DISTINCT FROM p.renter_name THEN 'wrong_renter'
            WHEN outcome LIKE '%BY_OTHER' AND e.renter_name IS DISTINCT FROM p.renter_name THEN 'wrong_renter'
            WHEN e.date_time IS DISTINCT FROM p.date_time THEN 'wrong_time'
        END,
        p.seq
    FROM parse_exception_archive e ASOF LEFT JOIN ingest_rented_archive p ON e.car_key = p.car_key AND e.seq >= p.seq
)
WHERE finding IS NOT NULL
