SELECT year(moved_at)::INTEGER AS ano, icao, name AS nome_aeroporto, razao_social,
    count(DISTINCT other_end) FILTER (is_departure AND other_end <> '') AS qtd_rotas_partida,
    count(DISTINCT other_end) FILTER (NOT is_departure AND other_end <> '') AS qtd_rotas_destino,
    count(*) AS qtd_pousos_decolagens
FROM movements LEFT JOIN airports USING (icao)
WHERE icao <> '' AND razao_social IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (PARTITION BY ano, icao ORDER BY count(*) DESC, razao_social) = 1
