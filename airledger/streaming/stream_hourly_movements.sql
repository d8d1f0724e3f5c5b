SELECT icao, date_trunc('hour', moved_at) AS hour_start,
    count(*) FILTER (is_departure) AS departures, count(*) FILTER (NOT is_departure) AS arrivals
FROM movements
WHERE icao <> ''
GROUP BY ALL
