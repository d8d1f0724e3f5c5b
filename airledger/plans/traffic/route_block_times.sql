SELECT icao_aerodromo_origem, icao_aerodromo_destino, n AS flights,
    durations[(10 * n + 99) // 100] AS p10_s,
    durations[(50 * n + 99) // 100] AS p50_s,
    durations[(90 * n + 99) // 100] AS p90_s
FROM (
    SELECT icao_aerodromo_origem, icao_aerodromo_destino, count(*) AS n,
        list_sort(list(date_diff('second', partida_real, chegada_real))) AS durations
    FROM flights
    WHERE icao_aerodromo_origem <> '' AND icao_aerodromo_destino <> ''
        AND chegada_real > partida_real
    GROUP BY ALL
)
