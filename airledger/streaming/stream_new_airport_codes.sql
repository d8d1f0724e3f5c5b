SELECT used_codes.icao, if(found.icao IS NULL, 'n encontrado', 'ok') AS status, found.name
FROM used_codes LEFT JOIN found_airports found ON found.icao = used_codes.icao
WHERE used_codes.icao NOT IN (SELECT icao FROM airports)
