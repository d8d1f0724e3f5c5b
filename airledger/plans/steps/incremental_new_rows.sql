SELECT * FROM flights_raw
WHERE source_file NOT IN (SELECT source_file FROM load_log WHERE status = 'done')
