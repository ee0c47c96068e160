-- uses: ingest_catalog
SELECT car_key, seq, car_model, is_reserved, renter_name FROM ingest_catalog
QUALIFY row_number() OVER (PARTITION BY car_key ORDER BY seq DESC) = 1 AND NOT deleted
