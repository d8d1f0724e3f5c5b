SELECT icao, razao_social, iata, cnpj, atividades_aereas, endereco_sede, telefone, e_mail,
    decisao_operacional, data_decisao_operacional, validade_operacional
FROM airlines
