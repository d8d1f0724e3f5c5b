WITH RECURSIVE
pairs AS (SELECT DISTINCT 'icao:' || icao AS a, 'cnpj:' || cnpj_digits AS b FROM listings),
neighbours AS (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
reached(member_id, other) AS (
    SELECT a, a FROM neighbours WHERE a IS NOT NULL
    UNION
    SELECT member_id, b FROM reached JOIN neighbours ON a = other WHERE b IS NOT NULL
)
SELECT member_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY member_id
