SELECT razao_social, count(*) AS codes FROM airlines GROUP BY razao_social
