-- uses: filter_accepted
SELECT cause, seq, car_key, json_object('carModel', car_model, 'renterName', renter_name, 'isReserved', is_reserved,
    'dateTime', strftime(date_time, '%Y-%m-%dT%H:%M:%S'))::VARCHAR AS payload
FROM filter_accepted
