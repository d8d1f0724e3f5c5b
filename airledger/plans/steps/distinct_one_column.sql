SELECT DISTINCT icao_aerodromo_origem AS code FROM flights_raw WHERE code <> ''
