SELECT record_id, icao_empresa_aerea, razao_social FROM named_flights
