WITH flows AS (
    SELECT date_trunc('month', partida_real) AS month_start,
        origin.state || ' / ' || origin.country_iso AS origin_area,
        destination.state || ' / ' || destination.country_iso AS destination_area,
        count(*) AS flights
    FROM flights
    JOIN airports origin ON origin.icao = icao_aerodromo_origem
    JOIN airports destination ON destination.icao = icao_aerodromo_destino
    WHERE partida_real IS NOT NULL AND origin_area IS NOT NULL AND destination_area IS NOT NULL
    GROUP BY ALL
),
year_before AS (
    SELECT month_start + INTERVAL 1 YEAR AS month_start, origin_area, destination_area,
        flights AS flown_then
    FROM flows
)
SELECT strftime(month_start, '%Y%m') AS flight_month, origin_area, destination_area, flights,
    coalesce(flown_then, 0) AS flights_year_before, flights / flown_then AS year_ratio
FROM flows LEFT JOIN year_before USING (month_start, origin_area, destination_area)
