WITH routes AS (
    SELECT DISTINCT icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination
    FROM flights_raw
    WHERE icao_aerodromo_origem <> '' AND icao_aerodromo_destino <> ''
)
SELECT icao,
    (SELECT count(*) FROM routes WHERE origin = icao) AS routes_out,
    (SELECT count(*) FROM routes WHERE destination = icao) AS routes_in,
    (
        SELECT count(*)
        FROM routes there
        JOIN routes back ON back.origin = there.destination AND back.destination = there.origin
        WHERE there.origin = icao
    ) AS routes_both_ways
FROM (SELECT DISTINCT unnest([origin, destination]) AS icao FROM routes)
