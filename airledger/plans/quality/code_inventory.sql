SELECT code,
    count(*) FILTER (role = 'icao_empresa_aerea') AS as_airline,
    count(*) FILTER (role = 'icao_aerodromo_origem') AS as_origin,
    count(*) FILTER (role = 'icao_aerodromo_destino') AS as_destination,
    code IN (SELECT icao FROM airports) AS in_airports,
    code IN (SELECT icao FROM airlines) AS in_registry
FROM flights_raw UNPIVOT (
    code FOR role IN (icao_empresa_aerea, icao_aerodromo_origem, icao_aerodromo_destino)
)
WHERE code <> ''
GROUP BY code
