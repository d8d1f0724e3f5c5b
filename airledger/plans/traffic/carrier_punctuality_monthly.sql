SELECT icao_empresa_aerea, strftime(partida_prevista, '%Y%m') AS flight_month,
    count(*) AS flights, count(*) FILTER (is_cancelled) AS cancelled, count(delay) AS measured,
    count(*) FILTER (delay <= 900) AS on_time, avg(delay) AS mean_delay_s
FROM (
    SELECT *, if(is_cancelled, NULL, date_diff('second', chegada_prevista, chegada_real)) AS delay
    FROM flights
)
WHERE icao_empresa_aerea <> '' AND partida_prevista IS NOT NULL
GROUP BY ALL
