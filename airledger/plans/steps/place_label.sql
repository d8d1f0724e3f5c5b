SELECT county || ' / ' || country_iso AS estado_uf, count(DISTINCT icao) AS airports,
    count(record_id) AS qtd_pousos_decolagens
FROM airports LEFT JOIN movements USING (icao)
GROUP BY estado_uf
