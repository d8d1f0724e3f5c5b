SELECT icao_empresa_aerea, icao_aerodromo_origem, icao_aerodromo_destino, count(*) AS qtd
FROM flights_raw
WHERE icao_empresa_aerea <> '' AND icao_aerodromo_origem <> '' AND icao_aerodromo_destino <> ''
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (
    PARTITION BY icao_empresa_aerea ORDER BY qtd DESC, icao_aerodromo_origem, icao_aerodromo_destino
) = 1
