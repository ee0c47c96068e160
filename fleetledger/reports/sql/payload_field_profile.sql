-- uses: decoded_records
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_objects
    FROM decoded_records
    WHERE is_object AND feed IN ('request', 'catalog')
), members AS (
    SELECT feed, feed_objects, logged_at, unnest(map_keys(kind)) AS field_name, unnest(map_values(kind)) AS member_kind
    FROM objects
)
SELECT feed, field_name,
    CASE
        WHEN member_kind = 'VARCHAR' THEN 'string'
        WHEN member_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member_kind)
    END AS json_type,
    count(*) AS records, count(*) / feed_objects AS share, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    if(feed = 'request', field_name IN ('carModel', 'dateTime', 'userName', 'requiredAction'),
        field_name IN ('carModel', 'isReserved', 'renterName')) AS expected
FROM members
GROUP BY feed, field_name, json_type, feed_objects
