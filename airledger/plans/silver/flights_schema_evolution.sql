WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS record_no FROM feed_objects),
fields AS (
    SELECT record_no, translate(strip_accents(field.key), 'ºª', 'oa') AS plain,
        field.value ->> '$' AS text
    FROM numbered, json_each(object) field
    QUALIFY row_number() OVER (PARTITION BY record_no, field.key ORDER BY field.id DESC) = 1
),
cells AS (
    SELECT record_no,
        lower(array_to_string(
            if(contains(plain, 'ICAO'), ['icao'], [])
                || regexp_extract_all(replace(plain, 'ICAO', ''), '[A-Z][a-z]+'),
            '_'
        )) AS column_name,
        any_value(text) AS text
    FROM fields
    WHERE fields.text IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) = 1 AND column_name NOT IN ('', 'source_file')
),
times AS (
    SELECT unnest(['partida_prevista', 'partida_real', 'chegada_prevista', 'chegada_real']) AS name
),
final_columns AS (
    SELECT column_name FROM cells
    UNION FROM times
    UNION SELECT unnest([
        'icao_empresa_aerea', 'numero_voo', 'codigo_tipo_linha', 'icao_aerodromo_origem',
        'icao_aerodromo_destino', 'situacao_voo', 'codigo_justificativa'
    ])
)
SELECT source_file, column_name,
    CASE
        WHEN column_name NOT IN (FROM times)
            OR try_strptime(
                regexp_extract(text, '^\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d$'), '%Y-%m-%d %H:%M:%S'
            ) IS NOT NULL
        THEN text
    END AS value,
    count(*) AS records
FROM numbered CROSS JOIN final_columns LEFT JOIN cells USING (record_no, column_name)
GROUP BY ALL
