SELECT ano,
    CASE grouping(country_iso, state, icao)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
    END AS grain,
    country_iso, state, icao, count(*) AS departures,
    count(DISTINCT nullif(icao_empresa_aerea, '')) AS airlines,
    count(DISTINCT nullif(other_end, '')) AS destinations
FROM (
    SELECT year(moved_at)::INTEGER AS ano, coalesce(country_iso, '?') AS country_iso,
        coalesce(state, '?') AS state, icao, icao_empresa_aerea, other_end
    FROM movements LEFT JOIN airports USING (icao)
    WHERE is_departure AND icao <> ''
)
GROUP BY ano, ROLLUP (country_iso, state, icao)
