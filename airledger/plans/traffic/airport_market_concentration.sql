WITH shares AS (
    SELECT icao, strftime(moved_at, '%Y%m') AS flight_month, icao_empresa_aerea, count(*) AS flown,
        count(*) / sum(count(*)) OVER (PARTITION BY icao, flight_month) AS share
    FROM movements
    WHERE is_departure AND icao <> '' AND icao_empresa_aerea <> ''
    GROUP BY 1, 2, 3
)
SELECT icao, flight_month, sum(flown)::BIGINT AS departures, count(*) AS airlines,
    sum(share * share) AS concentration,
    first(icao_empresa_aerea ORDER BY flown DESC, icao_empresa_aerea) AS leader,
    max(share) AS leader_share,
    coalesce(leader <> lag(leader) OVER (PARTITION BY icao ORDER BY flight_month), false)
        AS leader_changed
FROM shares
GROUP BY icao, flight_month
