SELECT icao, razao_social, qtd_destino FROM company_movements WHERE qtd_destino > 0
