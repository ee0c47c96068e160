-- uses: last_request, catalog_table
SELECT * FROM last_request SEMI JOIN catalog_table USING (car_key)
