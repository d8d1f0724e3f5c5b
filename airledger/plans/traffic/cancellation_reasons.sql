SELECT icao_empresa_aerea,
    coalesce(nullif(trim(codigo_justificativa, ' '), ''), '(none)') AS reason,
    count(*) AS cancellations,
    count(*) / sum(count(*)) OVER (PARTITION BY icao_empresa_aerea) AS share,
    rank() OVER (PARTITION BY icao_empresa_aerea ORDER BY count(*) DESC)::INTEGER AS reason_rank
FROM flights
WHERE is_cancelled AND icao_empresa_aerea <> ''
GROUP BY 1, 2
