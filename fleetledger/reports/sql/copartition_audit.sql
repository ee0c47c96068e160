-- uses: decoded_records
WITH placed AS (
    SELECT 'request topic' AS feed, log_offset AS seq, partition_no FROM request_topic
    UNION
    SELECT 'catalog topic', log_offset, partition_no FROM catalog_topic
), counts AS (
    SELECT car_key, partition_no, count(*) FILTER (feed = 'request topic') AS requests,
        count(*) FILTER (feed = 'catalog topic' AND payload IS NOT NULL) AS listings,
        count(*) FILTER (feed = 'catalog topic' AND payload IS NULL) AS deletes
    FROM decoded_records JOIN placed USING (feed, seq)
    WHERE car_key IS NOT NULL AND if(feed = 'request topic', date_time IS NOT NULL, payload IS NULL OR is_json)
    GROUP BY ALL
)
SELECT here.*, count(*) + 1 AS partitions,
    CASE
        WHEN here.requests > 0 AND here.listings = 0 AND max(other.listings) > 0 THEN 'missed_listing'
        WHEN here.requests * here.listings > 0 AND max(other.requests * other.listings) > 0 THEN 'rival_state'
        WHEN here.deletes > 0 AND here.listings = 0 AND max(other.listings) > 0 THEN 'missed_delete'
    END AS finding
FROM counts here JOIN counts other ON here.car_key = other.car_key AND here.partition_no <> other.partition_no
GROUP BY here.car_key, here.partition_no, here.requests, here.listings, here.deletes
