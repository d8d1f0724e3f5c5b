WITH exports AS (
    SELECT *, [razao_social, cnpj, validade_operacional] AS tracked
    FROM listings
    WHERE icao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao, exported_at ORDER BY row_id DESC) = 1
),
changes AS (
    SELECT * FROM exports
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY icao ORDER BY exported_at)
)
SELECT icao, (row_number() OVER history)::INTEGER AS version_no, razao_social, cnpj,
    validade_operacional, exported_at AS valid_from, lead(exported_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY icao ORDER BY exported_at)
