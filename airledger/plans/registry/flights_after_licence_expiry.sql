SELECT icao, strftime(partida_real, '%Y%m') AS flight_month, razao_social, licence_end,
    count(*) AS flights, min(partida_real) AS first_departure
FROM flights JOIN airlines ON icao = icao_empresa_aerea
WHERE partida_real::DATE > licence_end
GROUP BY ALL
