SELECT razao_social, icao_aerodromo_origem, icao_aerodromo_destino, qtd,
    qtd / sum(qtd) OVER (PARTITION BY razao_social) AS share, route_rank
FROM company_routes
