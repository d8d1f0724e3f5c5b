SELECT flight_month, records,
    days[(records * 50 + 99) // 100] AS p50_days,
    days[(records * 95 + 99) // 100] AS p95_days,
    days[(records * 99 + 99) // 100] AS p99_days,
    days[records] AS last_days
FROM (
    SELECT strftime(partida_prevista, '%Y%m') AS flight_month, count(*) AS records,
        list_sort(list((received_at::DATE - last_day(partida_prevista))::INTEGER)) AS days
    FROM flights
    WHERE partida_prevista IS NOT NULL
    GROUP BY flight_month
)
