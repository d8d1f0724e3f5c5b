WITH days AS (
    SELECT icao, run_date, bool_or(status = 'ok') AS found,
        lag(found) OVER (PARTITION BY icao ORDER BY run_date) AS found_before,
        bool_or(found) OVER (PARTITION BY icao ORDER BY run_date DESC) AS found_since
    FROM lookup_log
    WHERE icao <> ''
    GROUP BY icao, run_date
)
SELECT icao, count(*) AS days_asked, count(*) FILTER (found) AS days_found,
    min(run_date) FILTER (found) AS first_found,
    count(*) FILTER (found <> found_before) AS flips,
    count(*) FILTER (NOT found_since) AS open_misses
FROM days
GROUP BY icao
