SELECT coalesce(strftime(partida_prevista, '%Y%m'), 'unknown') AS flight_month,
    CASE
        WHEN razao_social IS NULL THEN 'no_airline'
        WHEN origin.name IS NULL THEN 'no_origin'
        WHEN destination.name IS NULL THEN 'no_destination'
        ELSE 'counted'
    END AS outcome,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY flight_month) AS share
FROM named_flights
LEFT JOIN airports origin ON origin.icao = icao_aerodromo_origem
LEFT JOIN airports destination ON destination.icao = icao_aerodromo_destino
GROUP BY 1, 2
