WITH latest AS (
    SELECT record_id FROM keyed_records
    QUALIFY row_number() OVER (
        PARTITION BY flight_key ORDER BY received_at DESC, record_id DESC
    ) = 1
),
totals AS (
    SELECT icao, razao_social, count(*) AS published, count(latest.record_id) AS restated
    FROM movements LEFT JOIN latest USING (record_id)
    WHERE icao <> '' AND razao_social IS NOT NULL
    GROUP BY icao, razao_social
),
before AS (
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY icao ORDER BY published DESC, razao_social) = 1
),
after AS (
    FROM totals
    WHERE restated > 0
    QUALIFY row_number() OVER (PARTITION BY icao ORDER BY restated DESC, razao_social) = 1
)
SELECT icao, name AS nome_aeroporto, before.razao_social, before.published AS qtd_pousos_decolagens,
    after.razao_social AS restated_leader, after.restated AS restated_total,
    before.razao_social IS DISTINCT FROM after.razao_social AS leader_changes
FROM before LEFT JOIN after USING (icao) LEFT JOIN airports USING (icao)
WHERE leader_changes OR before.published <> after.restated
