SELECT icao, count(*) FILTER (is_departure) AS qtd_partida,
    count(*) FILTER (NOT is_departure) AS qtd_destino
FROM airports LEFT JOIN movements USING (icao)
GROUP BY icao
