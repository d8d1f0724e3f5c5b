SELECT raw_name, column_name, count(DISTINCT source_file) AS files
FROM (SELECT source_file, unnest(raw_names) AS raw_name, unnest(names) AS column_name FROM headers)
GROUP BY ALL
