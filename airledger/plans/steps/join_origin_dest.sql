SELECT record_id, icao_aerodromo_origem, icao_aerodromo_destino,
    origin.name AS name_origem, origin.county || ' / ' || origin.country_iso AS estado_uf_origem,
    destination.name AS name_destino,
    destination.county || ' / ' || destination.country_iso AS estado_uf_destino
FROM flights_raw
LEFT JOIN airports origin ON origin.icao = icao_aerodromo_origem
LEFT JOIN airports destination ON destination.icao = icao_aerodromo_destino
