-- uses: rental_periods, ingest_rented_archive
SELECT *, coalesce(end_time, (SELECT max(date_time) FROM ingest_rented_archive)) AS measured_to FROM rental_periods
