WITH chained AS (
    SELECT *, row_number() OVER service AS leg_no,
        origin = lag(destination) OVER service
            AND date_diff('second', lag(arrives) OVER service, departs) BETWEEN 0 AND 10800
            AS continues
    FROM legs
    WINDOW service AS (
        PARTITION BY icao_empresa_aerea, numero_voo ORDER BY departs, arrives, origin, destination
    )
)
SELECT icao_empresa_aerea, numero_voo, journey_no, count(*) AS legs,
    arg_min(origin, leg_no) || '-' || string_agg(destination, '-' ORDER BY leg_no) AS stops,
    min(departs) AS starts_at, arg_max(arrives, leg_no) AS ends_at
FROM (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY icao_empresa_aerea, numero_voo ORDER BY leg_no
    ) AS journey_no
    FROM chained
)
GROUP BY icao_empresa_aerea, numero_voo, journey_no
