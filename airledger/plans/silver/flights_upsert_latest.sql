SELECT record_id, icao_empresa_aerea, numero_voo, icao_aerodromo_origem, icao_aerodromo_destino,
    partida_prevista, partida_real, chegada_real, situacao_voo
FROM flights
WHERE record_id IN (
    SELECT arg_max(record_id, (received_at, record_id)) FROM keyed_records GROUP BY flight_key
)
