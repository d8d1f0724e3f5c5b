WITH copies AS (
    SELECT record_id, row_number() OVER (
        PARTITION BY icao_empresa_aerea, numero_voo, codigo_tipo_linha, icao_aerodromo_origem,
            icao_aerodromo_destino, partida_prevista, partida_real, chegada_prevista, chegada_real,
            situacao_voo, codigo_justificativa
        ORDER BY received_at, record_id
    ) AS copy_no
    FROM flights_raw
),
loads AS (
    SELECT source_file, count(*) AS tries, bool_or(status = 'done') AS done
    FROM load_log GROUP BY source_file
)
SELECT source_file, count(record_id) AS records, count(*) FILTER (copy_no > 1) AS repeats,
    count(*) FILTER (received_at > partida_prevista + INTERVAL 336 HOUR) AS late_records,
    min(partida_prevista) AS first_departure, max(partida_prevista) AS last_departure,
    coalesce(tries, 0) AS attempts, coalesce(done, false) AS loaded
FROM flights JOIN copies USING (record_id) FULL JOIN loads USING (source_file)
GROUP BY ALL
