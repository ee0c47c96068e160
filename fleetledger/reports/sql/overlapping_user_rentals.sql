-- uses: rental_periods
SELECT a.seq, a.car_key, a.renter_name, a.start_time, count(*) AS other_rentals, min(b.start_time) AS oldest_start
FROM rental_periods a
JOIN rental_periods b ON a.renter_name = b.renter_name AND a.seq <> b.seq
    AND b.start_time <= a.start_time AND (b.end_time IS NULL OR b.end_time > a.start_time)
GROUP BY ALL
