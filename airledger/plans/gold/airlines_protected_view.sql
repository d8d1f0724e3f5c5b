SELECT row_id, razao_social, icao_iata,
    sha256('example-salt' || cnpj) AS cnpj_token,
    sha256('example-salt' || endereco_sede) AS endereco_sede_token,
    sha256('example-salt' || telefone) AS telefone_token,
    sha256('example-salt' || e_mail) AS e_mail_token
FROM airlines_raw
