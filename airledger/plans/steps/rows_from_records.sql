SELECT * FROM answers SEMI JOIN used_codes USING (icao)
