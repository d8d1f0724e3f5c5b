WITH fields AS (
    SELECT record_id, unnest(range(7)) AS place,
        unnest([
            'icao_empresa_aerea', 'icao_aerodromo_origem', 'icao_aerodromo_destino',
            'partida_prevista', 'partida_real', 'chegada_prevista', 'chegada_real'
        ]) AS field,
        unnest([
            icao_empresa_aerea, icao_aerodromo_origem, icao_aerodromo_destino,
            partida_prevista, partida_real, chegada_prevista, chegada_real
        ]) AS given
    FROM flights_raw
),
readings AS (
    SELECT *,
        CASE
            WHEN place = 0 AND regexp_full_match(given, ' *[A-Za-z]{3} *')
                OR place IN (1, 2) AND regexp_full_match(given, ' *[A-Za-z0-9]{4} *')
            THEN upper(trim(given))
            WHEN place > 2 AND regexp_full_match(
                given, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})[ T]\d\d:\d\d(:[0-5]\d)? *'
            )
            THEN try_strptime(
                replace(trim(given), 'T', ' '),
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']
            )::VARCHAR
        END AS meant
    FROM fields
),
records AS (
    SELECT record_id,
        list(coalesce(meant, given) ORDER BY place) AS shown,
        list(meant ORDER BY place) AS good,
        bool_or(place > 2 AND given <> '' AND meant IS NULL) AS has_bad_time,
        string_agg(field, ',' ORDER BY place) FILTER (meant <> given) AS mended
    FROM readings
    GROUP BY record_id
)
SELECT record_id, source_file,
    shown[1] AS icao_empresa_aerea, shown[2] AS icao_aerodromo_origem,
    shown[3] AS icao_aerodromo_destino, shown[4] AS partida_prevista, shown[5] AS partida_real,
    shown[6] AS chegada_prevista, shown[7] AS chegada_real, mended,
    nullif(concat_ws(',',
        CASE WHEN good[1] IS NULL THEN 'airline_code' END,
        CASE WHEN good[2] IS NULL OR good[3] IS NULL THEN 'airport_code' END,
        CASE WHEN has_bad_time THEN 'time_format' END,
        CASE WHEN good[6] <= good[4] OR good[7] <= good[5] THEN 'time_order' END,
        CASE WHEN good[4] IS NULL AND good[5] IS NULL THEN 'no_departure' END,
        CASE WHEN is_cancelled AND coalesce(good[5], good[7]) IS NOT NULL
            THEN 'cancelled_but_flown' END
    ), '') AS faults
FROM records JOIN flights USING (record_id)
WHERE mended IS NOT NULL
