-- The tables that the statements share; each statement is appended to this text.
WITH RECURSIVE
feed_objects AS (
    SELECT source_file, unnest(objects) AS object
    FROM (
        SELECT source_file,
            CASE json_type(try_cast(line_text AS JSON))
                WHEN 'OBJECT' THEN [try_cast(line_text AS JSON)]
                WHEN 'ARRAY' THEN json_extract(try_cast(line_text AS JSON), '$[*]')
            END AS objects
        FROM flight_json_lines
    )
    WHERE len(list_filter(objects, lambda o: json_type(o) = 'OBJECT')) = len(objects)
),
feed_records AS (
    SELECT source_file,
        object ->> 'ICAOEmpresaAérea' AS icao_empresa_aerea,
        object ->> 'NúmeroVoo' AS numero_voo,
        object ->> 'CódigoTipoLinha' AS codigo_tipo_linha,
        object ->> 'ICAOAeródromoOrigem' AS icao_aerodromo_origem,
        object ->> 'ICAOAeródromoDestino' AS icao_aerodromo_destino,
        object ->> 'PartidaPrevista' AS partida_prevista,
        object ->> 'PartidaReal' AS partida_real,
        object ->> 'ChegadaPrevista' AS chegada_prevista,
        object ->> 'ChegadaReal' AS chegada_real,
        object ->> 'SituaçãoVoo' AS situacao_voo,
        object ->> 'CódigoJustificativa' AS codigo_justificativa
    FROM feed_objects
),
silver_flights AS (
    SELECT * EXCLUDE (partida_prevista, partida_real, chegada_prevista, chegada_real),
        try_strptime(
            regexp_extract(
                COLUMNS('^(partida|chegada)_'), '^\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d$'
            ),
            '%Y-%m-%d %H:%M:%S'
        )
    FROM feed_records
),
flights AS (
    SELECT * EXCLUDE (partida_prevista, partida_real, chegada_prevista, chegada_real),
        try_strptime(
            regexp_extract(
                COLUMNS('^(partida|chegada)_'), '^\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d$'
            ),
            '%Y-%m-%d %H:%M:%S'
        ),
        coalesce(upper(trim(situacao_voo, ' ')) = 'CANCELADO', false) AS is_cancelled
    FROM flights_raw
),
keyed_records AS (
    SELECT *,
        CASE
            WHEN icao_empresa_aerea <> '' AND numero_voo <> ''
                AND icao_aerodromo_origem <> '' AND partida_prevista <> ''
            THEN [icao_empresa_aerea, numero_voo, icao_aerodromo_origem, partida_prevista]
            ELSE [record_id::VARCHAR]
        END AS flight_key
    FROM flights_raw
),
listings AS (
    SELECT *,
        nullif(string_split(icao_iata, ' ')[1], '') AS icao,
        nullif(string_split(icao_iata, ' ')[2], '') AS iata,
        nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS cnpj_digits,
        try_strptime(
            regexp_extract(data_decisao_operacional, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y'
        )::DATE AS decision_date,
        try_strptime(regexp_extract(validade_operacional, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
            AS licence_end
    FROM airlines_raw
),
airlines AS (
    SELECT *, count(*) OVER (PARTITION BY icao) AS times_listed
    FROM listings
    WHERE icao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao ORDER BY exported_at DESC, row_id DESC) = 1
),
named_flights AS (
    SELECT flights.*, razao_social
    FROM flights LEFT JOIN airlines ON icao = icao_empresa_aerea
),
movements AS (
    SELECT record_id, icao_empresa_aerea, razao_social, icao_aerodromo_origem AS icao,
        icao_aerodromo_destino AS other_end, partida_real AS moved_at, true AS is_departure
    FROM named_flights WHERE partida_real IS NOT NULL
    UNION ALL
    SELECT record_id, icao_empresa_aerea, razao_social, icao_aerodromo_destino,
        icao_aerodromo_origem, chegada_real, false
    FROM named_flights WHERE chegada_real IS NOT NULL
),
company_movements AS (
    SELECT icao, razao_social,
        count(*) FILTER (is_departure) AS qtd_partida,
        count(*) FILTER (NOT is_departure) AS qtd_destino,
        count(*) AS qtd_pousos_decolagens
    FROM movements
    GROUP BY ALL
),
company_routes AS (
    SELECT razao_social, icao_aerodromo_origem, icao_aerodromo_destino, count(*) AS qtd,
        row_number() OVER (
            PARTITION BY razao_social
            ORDER BY count(*) DESC, icao_aerodromo_origem, icao_aerodromo_destino
        )::INTEGER AS route_rank
    FROM named_flights
    JOIN airports origin ON origin.icao = icao_aerodromo_origem
    JOIN airports destination ON destination.icao = icao_aerodromo_destino
    WHERE razao_social IS NOT NULL AND origin.name IS NOT NULL AND destination.name IS NOT NULL
    GROUP BY 1, 2, 3
),
legs AS (
    SELECT DISTINCT icao_empresa_aerea, numero_voo, icao_aerodromo_origem AS origin,
        icao_aerodromo_destino AS destination, partida_prevista AS departs,
        chegada_prevista AS arrives
    FROM flights
    WHERE icao_empresa_aerea <> '' AND numero_voo <> '' AND icao_aerodromo_origem <> ''
        AND icao_aerodromo_destino <> '' AND chegada_prevista > partida_prevista
),
links AS (
    SELECT DISTINCT icao_aerodromo_origem AS src, icao_aerodromo_destino AS dst
    FROM flights
    WHERE partida_real IS NOT NULL AND icao_aerodromo_origem <> icao_aerodromo_destino
        AND icao_aerodromo_origem IN (SELECT icao FROM airports)
        AND icao_aerodromo_destino IN (SELECT icao FROM airports)
),
used_codes AS (
    SELECT icao, count(*) AS mentions
    FROM (SELECT unnest([icao_aerodromo_origem, icao_aerodromo_destino]) AS icao FROM flights_raw)
    WHERE icao <> ''
    GROUP BY icao
),
good_bodies AS (
    SELECT response_id, icao, fetched_at,
        CASE WHEN json_type(parsed) = 'OBJECT' AND NOT list_contains(json_keys(parsed), 'error')
            THEN parsed
        END AS object
    FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM airport_responses)
),
answers AS (
    SELECT response_id, icao, fetched_at,
        if(object IS NULL, 'n encontrado', 'ok') AS status,
        object ->> 'iata' AS iata, object ->> 'name' AS name, object ->> 'city' AS city,
        object ->> 'county' AS county, object ->> 'state' AS state,
        object ->> 'country_iso' AS country_iso,
        CASE WHEN json_type(object, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (object ->> 'latitude')::DOUBLE
        END AS latitude,
        CASE WHEN json_type(object, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (object ->> 'longitude')::DOUBLE
        END AS longitude
    FROM good_bodies
),
found_airports AS (
    SELECT * EXCLUDE (response_id, fetched_at, status)
    FROM answers
    WHERE icao <> ''
    QUALIFY row_number() OVER (PARTITION BY icao ORDER BY fetched_at DESC, response_id DESC) = 1
        AND status = 'ok'
),
retry_codes AS (
    SELECT icao, max(run_date) AS last_run_date
    FROM used_codes LEFT JOIN lookup_log USING (icao)
    GROUP BY icao
    HAVING (max(run_date) FILTER (status = 'ok') = max(run_date)) IS NOT TRUE
),
expected_header AS (
    SELECT [
        'razao_social', 'icao_iata', 'cnpj', 'atividades_aereas', 'endereco_sede', 'telefone',
        'e_mail', 'decisao_operacional', 'data_decisao_operacional', 'validade_operacional'
    ] AS expected
),
-- DuckDB has no NFKD; stripping accents and ordinal signs comes to the same for Portuguese.
headers AS (
    SELECT source_file, min(line_no) AS header_no,
        string_split(arg_min(coalesce(line_text, ''), line_no), ';') AS raw_names,
        list_transform(
            raw_names, lambda n: translate(lower(trim(strip_accents(n))), 'ºª .-', 'oa___')
        ) AS names
    FROM airline_csv_lines
    GROUP BY source_file
),
silver_airlines AS (
    SELECT source_file, f[1] AS razao_social, f[3] AS cnpj, f[4] AS atividades_aereas,
        f[5] AS endereco_sede, f[6] AS telefone, f[7] AS e_mail, f[8] AS decisao_operacional,
        try_strptime(regexp_extract(f[9], '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE
            AS data_decisao_operacional,
        f[10] AS validade_operacional,
        nullif(string_split(f[2], ' ')[1], '') AS icao,
        nullif(string_split(f[2], ' ')[2], '') AS iata
    FROM (
        SELECT source_file,
            list_transform(string_split(line_text, ';'), lambda v: nullif(v, '')) AS f
        FROM airline_csv_lines JOIN headers USING (source_file)
        WHERE line_no > header_no AND names = (SELECT expected FROM expected_header)
    )
    WHERE len(f) = 10
)
