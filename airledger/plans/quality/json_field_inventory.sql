WITH fields AS (
    SELECT raw_name, translate(strip_accents(raw_name), 'ºª', 'oa') AS plain,
        count(*) AS records, count(DISTINCT source_file) AS files
    FROM (
        SELECT source_file, unnest(list_distinct(json_keys(object))) AS raw_name FROM feed_objects
    )
    GROUP BY raw_name
)
SELECT raw_name,
    lower(array_to_string(
        if(contains(plain, 'ICAO'), ['icao'], [])
            || regexp_extract_all(replace(plain, 'ICAO', ''), '[A-Z][a-z]+'),
        '_'
    )) AS column_name,
    records, files,
    CASE
        WHEN column_name = '' THEN 'empty'
        WHEN count(*) OVER (PARTITION BY column_name) > 1 THEN 'clash'
        ELSE 'ok'
    END AS status
FROM fields
