-- uses: last_request_changelog
SELECT * EXCLUDE (seq) FROM last_request_changelog
QUALIFY row_number() OVER (PARTITION BY car_key ORDER BY seq DESC) = 1
