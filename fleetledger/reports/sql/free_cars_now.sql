-- uses: catalog_table, car_state
SELECT *, row_number() OVER (PARTITION BY car_model ORDER BY free_since NULLS FIRST, car_key) AS idle_rank
FROM (
    SELECT car_key, c.car_model, CASE WHEN NOT s.is_reserved THEN s.date_time END AS free_since
    FROM catalog_table c LEFT JOIN car_state s USING (car_key)
    WHERE s.is_reserved IS NOT TRUE
)
