SELECT * FROM found_airports SEMI JOIN used_codes USING (icao)
