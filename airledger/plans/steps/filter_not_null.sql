SELECT record_id, icao_empresa_aerea, icao_aerodromo_origem, icao_aerodromo_destino,
    partida_real, chegada_real
FROM flights
WHERE partida_real IS NOT NULL AND chegada_real IS NOT NULL
