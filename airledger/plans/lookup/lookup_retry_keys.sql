SELECT icao, if(last_run_date IS NULL, 'new', 'n encontrado') AS reason, last_run_date
FROM retry_codes
