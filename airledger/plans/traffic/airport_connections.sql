WITH hops AS (SELECT * FROM legs WHERE origin <> destination),
per_arrival AS (
    SELECT inbound.*, count(outbound.departs) AS onward,
        count(*) FILTER (outbound.icao_empresa_aerea = inbound.icao_empresa_aerea) AS own_onward
    FROM hops inbound
    LEFT JOIN hops outbound
        ON outbound.origin = inbound.destination AND outbound.destination <> inbound.origin
        AND outbound.departs BETWEEN inbound.arrives + INTERVAL 30 MINUTE
            AND inbound.arrives + INTERVAL 180 MINUTE
    GROUP BY ALL
)
SELECT destination AS icao, arrives::DATE AS arrival_day, count(*) AS arrivals,
    sum(onward)::BIGINT AS connections, sum(own_onward)::BIGINT AS same_airline,
    count(*) FILTER (onward > 0) AS connected_arrivals
FROM per_arrival
GROUP BY ALL
