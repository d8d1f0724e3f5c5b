SELECT * EXCLUDE (source_file) FROM feed_records
