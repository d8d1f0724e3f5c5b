SELECT record_id, typed.source_file, concat_ws(',',
    CASE WHEN regexp_full_match(typed.icao_empresa_aerea, '[A-Z]{3}') IS NOT TRUE
        THEN 'airline_code' END,
    CASE WHEN (
        regexp_full_match(typed.icao_aerodromo_origem, '[A-Z0-9]{4}')
        AND regexp_full_match(typed.icao_aerodromo_destino, '[A-Z0-9]{4}')
    ) IS NOT TRUE THEN 'airport_code' END,
    CASE WHEN raw.partida_prevista <> '' AND typed.partida_prevista IS NULL
        OR raw.partida_real <> '' AND typed.partida_real IS NULL
        OR raw.chegada_prevista <> '' AND typed.chegada_prevista IS NULL
        OR raw.chegada_real <> '' AND typed.chegada_real IS NULL THEN 'time_format' END,
    CASE WHEN typed.chegada_prevista <= typed.partida_prevista
        OR typed.chegada_real <= typed.partida_real THEN 'time_order' END,
    CASE WHEN coalesce(typed.partida_prevista, typed.partida_real) IS NULL THEN 'no_departure' END,
    CASE WHEN is_cancelled AND coalesce(typed.partida_real, typed.chegada_real) IS NOT NULL
        THEN 'cancelled_but_flown' END
) AS faults
FROM flights typed JOIN flights_raw raw USING (record_id)
WHERE faults <> ''
