WITH points AS (
    SELECT icao, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
measured AS (
    SELECT icao_empresa_aerea, year(partida_real)::INTEGER AS ano,
        sin((b.lat - a.lat) / 2) ** 2
            + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2 AS h,
        2 * 6371 * asin(sqrt(if(h > 1, 1, h))) AS km
    FROM flights
    LEFT JOIN points a ON a.icao = icao_aerodromo_origem
    LEFT JOIN points b ON b.icao = icao_aerodromo_destino
    WHERE icao_empresa_aerea <> '' AND partida_real IS NOT NULL
)
SELECT icao_empresa_aerea, ano, count(*) AS flights, count(km) AS located,
    sum(km) AS total_km, max(km) AS longest_km
FROM measured
GROUP BY ALL
