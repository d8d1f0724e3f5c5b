SELECT DISTINCT * EXCLUDE (record_id, source_file, received_at) FROM flights_raw
