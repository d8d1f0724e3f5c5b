WITH RECURSIVE
timetable AS (
    SELECT icao_aerodromo_origem AS src, icao_aerodromo_destino AS dst,
        partida_prevista AS departs, chegada_prevista AS arrives
    FROM flights
    WHERE src <> '' AND dst <> '' AND src <> dst AND arrives > departs
),
main_hub AS (SELECT src FROM timetable GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
reached(icao, hub, earliest_arrival) USING KEY (icao) AS (
    SELECT src, src, TIMESTAMP '2021-07-01' - INTERVAL 30 MINUTE FROM main_hub
    UNION ALL
    SELECT dst, reached.hub, min(arrives)
    FROM reached
    JOIN timetable
        ON src = reached.icao AND departs >= reached.earliest_arrival + INTERVAL 30 MINUTE
    ANTI JOIN recurring.reached known ON known.icao = dst AND known.earliest_arrival <= arrives
    GROUP BY dst, reached.hub
)
SELECT * FROM reached WHERE icao <> hub
