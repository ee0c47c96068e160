-- The distinct records of all seven logs, with their top-level JSON fields and types as maps.
WITH records AS (
    SELECT DISTINCT 'request' AS feed, seq, car_key, payload, logged_at FROM car_requests
    UNION ALL SELECT DISTINCT 'catalog', seq, car_key, payload, logged_at FROM car_catalog
    UNION ALL SELECT DISTINCT 'rented', seq, car_key, payload, logged_at FROM rented_archive
    UNION ALL SELECT DISTINCT 'exception', seq, car_key, payload, logged_at FROM exception_archive
    UNION ALL SELECT 'saved ' || store_name, seq, car_key, payload, NULL FROM saved_state
    UNION ALL SELECT DISTINCT 'request topic', log_offset, car_key, payload, logged_at FROM request_topic
    UNION ALL SELECT DISTINCT 'catalog topic', log_offset, car_key, payload, logged_at FROM catalog_topic
), judged AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity.
    SELECT *, coalesce(json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'), false) AS is_json
    FROM records
), documents AS (
    SELECT *, CASE WHEN is_json AND regexp_matches(payload, '^\s*\{') THEN payload END AS document FROM judged
), members AS (
    SELECT *, json_keys(document) AS names, json_extract_string(document, '$.*') AS texts,
        json_type(document, '$.*') AS kinds
    FROM documents
), winners AS (
    SELECT *, list_filter(range(1, len(names) + 1), lambda i: NOT list_contains(names[i + 1:], names[i])) AS kept
    FROM members
), maps AS (
    SELECT feed, seq, car_key, payload, logged_at, is_json, document IS NOT NULL AS is_object,
        map(list_select(names, kept), list_select(texts, kept)) AS field,
        map(list_select(names, kept), list_select(kinds, kept)) AS kind
    FROM winners
)
SELECT *,
    CASE WHEN regexp_full_match(field['dateTime'], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND field['dateTime'] >= '0001'
        THEN try_strptime(field['dateTime'], '%Y-%m-%dT%H:%M:%S') END AS date_time,
    CASE WHEN kind['isReserved'] = 'BOOLEAN' THEN field['isReserved'] = 'true' END AS is_reserved
FROM maps
