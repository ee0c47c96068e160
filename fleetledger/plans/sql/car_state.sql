-- uses: reservation_decisions, rejection_messages
SELECT d.car_key, seq, car_model, renter_name, is_reserved, date_time, message
FROM reservation_decisions d LEFT JOIN rejection_messages USING (cause, seq)
QUALIFY row_number() OVER (PARTITION BY d.car_key ORDER BY seq DESC, cause DESC) = 1
