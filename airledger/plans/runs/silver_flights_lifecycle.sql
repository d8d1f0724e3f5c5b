WITH loaded AS (
    SELECT record_id FROM flights
    WHERE received_at < TIMESTAMP '2021-10-01'
        AND source_file IN (SELECT source_file FROM load_log WHERE status = 'done')
),
reloaded AS (
    FROM loaded
    UNION
    SELECT record_id FROM flights
    WHERE strftime(coalesce(partida_prevista, partida_real), '%Y%m') = '202109'
),
stored AS (
    SELECT 'full' AS stage, record_id FROM loaded
    UNION SELECT 'reload', record_id FROM reloaded
    UNION SELECT 'append', record_id FROM reloaded
    UNION SELECT 'append', record_id FROM flights WHERE received_at < TIMESTAMP '2022-01-01'
    UNION SELECT 'stream', record_id FROM flights
    UNION
    SELECT 'corrections', arg_max(record_id, (received_at, record_id))
    FROM keyed_records GROUP BY flight_key
)
SELECT stage, silver_records, name AS nome_aeroporto, icao, razao_social,
    count(*) FILTER (is_departure) AS qtd_partida,
    count(*) FILTER (NOT is_departure) AS qtd_destino,
    count(*) AS qtd_pousos_decolagens
FROM stored
JOIN (SELECT stage, count(*) AS silver_records FROM stored GROUP BY stage) USING (stage)
JOIN movements USING (record_id)
LEFT JOIN airports USING (icao)
WHERE icao <> '' AND razao_social IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (PARTITION BY stage, icao ORDER BY count(*) DESC, razao_social) = 1
