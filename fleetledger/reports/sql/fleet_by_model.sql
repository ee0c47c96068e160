-- uses: catalog_table, car_state
SELECT c.car_model, count(*) AS listed_cars, count(*) FILTER (s.is_reserved) AS held_cars,
    listed_cars - held_cars AS free_cars, count(DISTINCT s.renter_name) FILTER (s.is_reserved) AS renters,
    held_cars / listed_cars AS held_share
FROM catalog_table c LEFT JOIN car_state s USING (car_key)
GROUP BY c.car_model
