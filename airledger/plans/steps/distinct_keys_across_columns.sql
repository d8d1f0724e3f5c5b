SELECT icao AS code FROM used_codes
UNION
SELECT icao_empresa_aerea FROM flights_raw WHERE icao_empresa_aerea <> ''
