SELECT row_id, decision_date AS data_decisao_operacional, licence_end AS validade_operacional
FROM listings
