WITH exports AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY icao, exported_at ORDER BY row_id DESC) = 1
)
SELECT record_id, departure, row_id AS registry_row_id, razao_social, cnpj
FROM (SELECT *, coalesce(partida_real, partida_prevista) AS departure FROM flights)
ASOF LEFT JOIN exports ON icao = icao_empresa_aerea AND departure >= exported_at
