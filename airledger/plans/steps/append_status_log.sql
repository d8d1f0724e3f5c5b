SELECT * FROM lookup_log
