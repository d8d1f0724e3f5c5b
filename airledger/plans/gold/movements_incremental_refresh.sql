WITH latest AS (
    SELECT arg_max(record_id, (received_at, record_id)) AS latest_now,
        arg_max(record_id, (received_at, record_id))
            FILTER (received_at < TIMESTAMP '2021-10-01') AS latest_before
    FROM keyed_records
    GROUP BY flight_key
),
counted AS (
    SELECT latest_now AS record_id, 1 AS sign FROM latest
    UNION ALL
    SELECT latest_before, -1 FROM latest
)
SELECT icao, icao_empresa_aerea,
    count(*) FILTER (sign = 1 AND is_departure) AS qtd_partida,
    count(*) FILTER (sign = 1 AND NOT is_departure) AS qtd_destino,
    sum(sign)::BIGINT AS net_change
FROM movements JOIN counted USING (record_id)
WHERE icao <> '' AND icao_empresa_aerea <> ''
GROUP BY ALL
