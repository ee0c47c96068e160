-- uses: ingest_requests, ingest_catalog
SELECT 'request' AS feed, * FROM ingest_requests
UNION ALL BY NAME
SELECT 'catalog' AS feed, * FROM ingest_catalog
