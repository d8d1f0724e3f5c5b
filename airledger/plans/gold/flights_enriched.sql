SELECT record_id, razao_social,
    origin.name AS name_origem, origin.county || ' / ' || origin.country_iso AS estado_uf_origem,
    destination.name AS name_destino,
    destination.county || ' / ' || destination.country_iso AS estado_uf_destino,
    partida_prevista,
    date_diff('second', partida_prevista, partida_real) AS departure_delay_s,
    date_diff('second', chegada_prevista, chegada_real) AS arrival_delay_s
FROM named_flights
LEFT JOIN airports origin ON origin.icao = icao_aerodromo_origem
LEFT JOIN airports destination ON destination.icao = icao_aerodromo_destino
