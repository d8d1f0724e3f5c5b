SELECT icao, iata, razao_social, cnpj, decision_date AS data_decisao_operacional,
    validade_operacional, source_file, times_listed AS listings
FROM airlines
