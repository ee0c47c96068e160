-- uses: filter_rejected
SELECT cause, seq, car_key, outcome, message FROM filter_rejected
