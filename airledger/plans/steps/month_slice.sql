SELECT * EXCLUDE (is_cancelled),
    strftime(coalesce(partida_prevista, partida_real), '%Y%m') AS flight_month
FROM flights
WHERE flight_month = '202109'
