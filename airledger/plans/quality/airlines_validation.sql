WITH checked AS (
    SELECT *, list_transform([12, 13], lambda n: list_sum(list_transform(
        range(n), lambda i: try_cast(cnpj_digits[n - i] AS INTEGER) * (i % 8 + 2)
    )) * 10 % 11 % 10) AS check_digits
    FROM listings
)
SELECT row_id, source_file, concat_ws(',',
    CASE WHEN coalesce(trim(razao_social, ' '), '') = '' THEN 'name' END,
    CASE WHEN NOT regexp_full_match(icao_iata, '[A-Z]{3}( [A-Z0-9]{2})?') THEN 'code' END,
    CASE WHEN (len(cnpj_digits) = 14 AND cnpj_digits[13:] = array_to_string(check_digits, ''))
        IS NOT TRUE THEN 'cnpj' END,
    CASE WHEN len(string_split(e_mail, '@')) <> 2 THEN 'e_mail' END,
    CASE WHEN data_decisao_operacional IS NOT NULL AND decision_date IS NULL
        OR validade_operacional IS NOT NULL AND licence_end IS NULL THEN 'date' END,
    CASE WHEN licence_end < decision_date THEN 'date_order' END
) AS faults
FROM checked
WHERE faults <> ''
