SELECT source_file, column_no, raw_name, column_name,
    CASE
        WHEN column_name = '' THEN 'empty'
        WHEN count(*) OVER (PARTITION BY source_file, column_name) > 1 THEN 'clash'
        WHEN expected[column_no] = column_name THEN 'ok'
        WHEN list_contains(expected, column_name) THEN 'moved'
        ELSE 'unknown'
    END AS status
FROM (
    SELECT source_file, generate_subscripts(names, 1)::INTEGER AS column_no,
        unnest(raw_names) AS raw_name, unnest(names) AS column_name,
        (SELECT expected FROM expected_header) AS expected
    FROM headers
)
