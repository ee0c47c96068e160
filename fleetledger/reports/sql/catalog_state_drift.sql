-- uses: catalog_table, car_state
SELECT * FROM (
    SELECT car_key,
        CASE
            WHEN s.is_reserved IS NOT TRUE THEN CASE WHEN c.is_reserved THEN 'free_but_shown_reserved' END
            WHEN c.seq IS NULL THEN 'held_but_deleted'
            WHEN c.is_reserved IS NOT TRUE THEN 'held_but_shown_free'
            WHEN c.renter_name IS DISTINCT FROM s.renter_name THEN 'other_renter'
        END AS finding,
        c.renter_name AS catalog_renter, s.renter_name AS state_renter,
        CASE WHEN s.is_reserved THEN s.date_time END AS held_since
    FROM catalog_table c FULL JOIN car_state s USING (car_key)
)
WHERE finding IS NOT NULL
