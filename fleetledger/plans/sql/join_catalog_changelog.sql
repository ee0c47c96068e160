-- uses: last_request_changelog, ingest_catalog
SELECT 'request' AS cause, r.*
FROM last_request_changelog r ASOF JOIN ingest_catalog c ON r.car_key = c.car_key AND r.seq >= c.seq
WHERE NOT c.deleted
UNION ALL
SELECT 'catalog', c.seq, r.* EXCLUDE (seq)
FROM ingest_catalog c ASOF JOIN last_request_changelog r ON c.car_key = r.car_key AND c.seq > r.seq
WHERE NOT c.deleted
