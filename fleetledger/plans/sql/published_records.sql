-- uses: sink_rented_cars, sink_user_exceptions
SELECT cause, seq, car_key, 'rented_cars' AS destination, payload FROM sink_rented_cars
UNION ALL
SELECT cause, seq, car_key, 'user_exceptions', payload FROM sink_user_exceptions
