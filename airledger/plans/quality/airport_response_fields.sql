SELECT key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS answers, count(DISTINCT icao) AS codes, min(fetched_at) AS first_seen
FROM (
    SELECT icao, fetched_at, field.key, arg_max(field.type, field.id) AS type
    FROM good_bodies, json_each(object) field
    GROUP BY response_id, icao, fetched_at, field.key
)
GROUP BY ALL
