-- uses: filter_rejected
SELECT cause, seq, car_key,
    json_object('message', message, 'dateTime', strftime(date_time, '%Y-%m-%dT%H:%M:%S'))::VARCHAR AS payload
FROM filter_rejected
