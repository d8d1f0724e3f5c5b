SELECT icao, razao_social, qtd_partida FROM company_movements WHERE qtd_partida > 0
