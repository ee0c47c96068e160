-- uses: filter_rejected
SELECT cause, seq, car_key, message, date_time FROM filter_rejected
