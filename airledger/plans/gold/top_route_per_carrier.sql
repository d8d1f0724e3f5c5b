SELECT razao_social,
    origin.name AS name_origem, icao_aerodromo_origem,
    origin.county || ' / ' || origin.country_iso AS estado_uf_origem,
    destination.name AS name_destino, icao_aerodromo_destino,
    destination.county || ' / ' || destination.country_iso AS estado_uf_destino
FROM company_routes
JOIN airports origin ON origin.icao = icao_aerodromo_origem
JOIN airports destination ON destination.icao = icao_aerodromo_destino
WHERE route_rank = 1
