-- uses: reservation_decisions
WITH linked AS (
    SELECT *, outcome IN ('RESERVED', 'CANCELLED') AS accepted,
        max(seq) FILTER (outcome IN ('RESERVED', 'CANCELLED')) OVER (PARTITION BY car_key ORDER BY seq, cause)
            AS accepted_seq
    FROM reservation_decisions
)
SELECT cause, seq, car_key, accepted_seq, car_model, renter_name, is_reserved, date_time,
    row_number() OVER (PARTITION BY car_key, accepted_seq ORDER BY seq, cause) AS streak
FROM linked
WHERE NOT accepted
