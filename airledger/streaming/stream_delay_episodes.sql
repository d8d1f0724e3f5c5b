WITH delayed AS (
    SELECT icao_aerodromo_origem AS icao, partida_real,
        date_diff('second', partida_prevista, partida_real) AS delay,
        partida_real - lag(partida_real) OVER (PARTITION BY icao ORDER BY partida_real) AS gap
    FROM flights
    WHERE icao <> '' AND delay > 1800
)
SELECT icao, min(partida_real) AS first_departure, max(partida_real) AS last_departure,
    count(*) AS flights, max(delay) AS max_delay_s
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 3600 SECOND) OVER (
        PARTITION BY icao ORDER BY partida_real
    ) AS episode
    FROM delayed
)
GROUP BY icao, episode
