SELECT record_id, field_name, lag(record_id) OVER history AS previous_record_id,
    lag(new_value) OVER history AS old_value, new_value
FROM keyed_records UNPIVOT INCLUDE NULLS (
    new_value FOR field_name IN (
        codigo_tipo_linha, icao_aerodromo_destino, partida_real, chegada_prevista, chegada_real,
        situacao_voo, codigo_justificativa
    )
)
WINDOW history AS (PARTITION BY flight_key, field_name ORDER BY received_at, record_id)
QUALIFY previous_record_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
