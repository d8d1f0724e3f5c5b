SELECT icao, moved_at AS peak_start, departures, total - departures AS arrivals, total AS movements
FROM (
    SELECT icao, moved_at, count(*) FILTER (is_departure) OVER span AS departures,
        count(*) OVER span AS total
    FROM movements
    WHERE icao <> ''
    WINDOW span AS (
        PARTITION BY icao ORDER BY moved_at
        RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING
    )
)
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY total DESC, moved_at) = 1
