SELECT * EXCLUDE (icao_iata, cnpj_digits, decision_date, licence_end)
    REPLACE (decision_date AS data_decisao_operacional)
FROM listings
