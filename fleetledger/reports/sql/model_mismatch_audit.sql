-- uses: ingest_requests, ingest_catalog
SELECT r.seq, r.car_key, r.car_model AS request_model, c.car_model AS catalog_model, c.seq AS catalog_seq,
    CASE
        WHEN r.car_model IS NULL OR c.car_model IS NULL THEN 'missing'
        WHEN translate(trim(r.car_model, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(c.car_model, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            THEN 'spelling'
        ELSE 'different'
    END AS kind
FROM ingest_requests r ASOF JOIN ingest_catalog c ON r.car_key = c.car_key AND r.seq >= c.seq
WHERE NOT c.deleted AND r.car_model IS DISTINCT FROM c.car_model
