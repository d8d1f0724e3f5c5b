WITH asked AS (
    SELECT DISTINCT run_date, unnest([icao_aerodromo_origem, icao_aerodromo_destino]) AS icao
    FROM (VALUES (DATE '2021-07-01'), (DATE '2022-07-01')) runs(run_date)
    JOIN flights_raw ON received_at < run_date
)
SELECT run_date, asked.icao,
    coalesce(arg_max(status, (fetched_at, response_id)), 'n encontrado') AS status
FROM asked LEFT JOIN answers ON answers.icao = asked.icao AND fetched_at < run_date
WHERE asked.icao <> ''
GROUP BY ALL
