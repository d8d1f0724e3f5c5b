WITH days AS (
    SELECT icao_aerodromo_origem AS icao, partida_prevista::DATE AS flight_day,
        count(*) AS flights, count(*) FILTER (is_cancelled) AS cancelled
    FROM flights
    WHERE icao_aerodromo_origem <> '' AND partida_prevista IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    coalesce(sum(flights) OVER weeks, 0)::BIGINT AS prior_flights,
    coalesce(sum(cancelled) OVER weeks, 0)::BIGINT AS prior_cancelled,
    cancelled >= 2 AND prior_flights > 0
        AND cancelled * prior_flights >= 3 * prior_cancelled * flights AS disrupted
FROM days
WINDOW weeks AS (
    PARTITION BY icao ORDER BY flight_day
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
