SELECT run_date, count(*) AS lines, count(*) FILTER (status = 'ok') AS found
FROM lookup_log
GROUP BY run_date
