SELECT row_id, icao, iata FROM listings
