WITH activities AS (
    SELECT DISTINCT icao, trim(unnest(string_split(atividades_aereas, ',')), ' ') AS activity
    FROM airlines
)
SELECT activity, count(DISTINCT icao) AS airlines,
    count(DISTINCT icao_empresa_aerea) AS flying_airlines, count(record_id) AS departures
FROM activities LEFT JOIN flights ON icao = icao_empresa_aerea AND partida_real IS NOT NULL
WHERE activity <> ''
GROUP BY activity
