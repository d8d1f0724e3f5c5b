WITH days AS (
    SELECT [icao_empresa_aerea, icao_aerodromo_origem, icao_aerodromo_destino] AS service,
        partida_real::DATE AS service_day, count(*) AS flown,
        service_day - lag(service_day) OVER (PARTITION BY service ORDER BY service_day) AS gap
    FROM flights
    WHERE icao_empresa_aerea <> '' AND icao_aerodromo_origem <> ''
        AND icao_aerodromo_destino <> '' AND partida_real IS NOT NULL
    GROUP BY 1, 2
)
SELECT service[1] AS icao_empresa_aerea, service[2] AS icao_aerodromo_origem,
    service[3] AS icao_aerodromo_destino, min(service_day) AS first_day,
    max(service_day) AS last_day, count(*) AS service_days, sum(flown)::BIGINT AS flights,
    first(gap ORDER BY service_day)::INTEGER AS days_suspended
FROM (
    SELECT *, count(*) FILTER (gap > 28) OVER (PARTITION BY service ORDER BY service_day) AS spell
    FROM days
)
GROUP BY service, spell
