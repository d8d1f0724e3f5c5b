WITH asked AS (
    SELECT DISTINCT run_date, unnest([icao_aerodromo_origem, icao_aerodromo_destino]) AS icao
    FROM (VALUES (DATE '2021-07-01'), (DATE '2022-07-01')) runs(run_date)
    JOIN flights_raw ON received_at < run_date
),
landed AS (
    SELECT run_date, asked.icao, response_id, body
    FROM asked LEFT JOIN airport_responses seen ON seen.icao = asked.icao AND fetched_at < run_date
    WHERE asked.icao <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_date, asked.icao ORDER BY fetched_at DESC, response_id DESC
    ) = 1
),
fields AS (
    SELECT run_date, landed.icao, field.key AS field_name, field.value,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(field.type)
        END AS kind
    FROM landed JOIN good_bodies USING (response_id), json_each(object) field
    WHERE run_date = DATE '2022-07-01'
    QUALIFY row_number() OVER (PARTITION BY response_id, field.key ORDER BY field.id DESC) = 1
)
SELECT 'airports' AS layer, run_date, icao, field_name, kind AS json_type,
    CASE kind WHEN 'string' THEN value ->> '$' END AS text_value,
    CASE kind WHEN 'number' THEN value::DOUBLE END AS number_value,
    CASE WHEN kind NOT IN ('string', 'number') THEN json_normalize(value)::VARCHAR END AS json_value
FROM fields WHERE kind <> 'null'
UNION ALL BY NAME
SELECT 'bronze' AS layer, run_date, icao, body AS text_value FROM landed
