SELECT icao, fetched_at, body
FROM used_codes LEFT JOIN airport_responses USING (icao)
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY fetched_at DESC, response_id DESC) = 1
