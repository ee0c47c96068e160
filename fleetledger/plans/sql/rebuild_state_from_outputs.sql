-- uses: decoded_records, ingest_rented_archive, parse_exception_archive
WITH records AS (
    SELECT car_key, seq, renter_name, is_reserved, date_time, NULL AS message FROM ingest_rented_archive
    UNION ALL
    SELECT e.car_key, e.seq, if(outcome = 'ALREADY_YOURS', user_name, renter_name), outcome <> 'NOT_RESERVED',
        e.date_time, field['message']
    FROM parse_exception_archive e JOIN decoded_records d ON d.feed = 'exception' AND d.seq = e.seq
    WHERE outcome <> 'UNPARSED' AND e.date_time IS NOT NULL
), judged AS (
    SELECT r.*, c.car_model, CASE
        WHEN r.message IS NULL THEN 'change'
        WHEN c.renter_name IS NOT DISTINCT FROM r.renter_name AND c.is_reserved = r.is_reserved
            AND c.date_time = r.date_time THEN 'confirmed'
        ELSE 'inferred'
    END AS evidence
    FROM (SELECT DISTINCT ON (car_key) * FROM records ORDER BY seq DESC, message NULLS LAST) r
    LEFT JOIN (SELECT DISTINCT ON (car_key) * FROM ingest_rented_archive ORDER BY seq DESC) c USING (car_key)
)
SELECT car_key, seq, if(evidence = 'inferred', NULL, car_model) AS car_model, renter_name, is_reserved, date_time,
    message, evidence
FROM judged
