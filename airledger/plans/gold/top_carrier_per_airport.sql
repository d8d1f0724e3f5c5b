SELECT name AS nome_aeroporto, icao, razao_social, qtd_partida, qtd_destino, qtd_pousos_decolagens
FROM company_movements LEFT JOIN airports USING (icao)
WHERE icao <> '' AND razao_social IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY qtd_pousos_decolagens DESC, razao_social) = 1
