WITH days AS (
    SELECT exported_at::DATE AS export_day, row_number() OVER (ORDER BY export_day) AS day_no
    FROM airlines_raw
    GROUP BY export_day
),
daily AS (
    SELECT day_no, cnpj_digits, [
        razao_social, icao_iata, atividades_aereas, endereco_sede, telefone, e_mail,
        decisao_operacional, data_decisao_operacional, validade_operacional
    ] AS fields
    FROM listings JOIN days ON export_day = exported_at::DATE
    WHERE cnpj_digits IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day_no, cnpj_digits ORDER BY exported_at DESC, row_id DESC
    ) = 1
),
earlier AS (SELECT day_no + 1 AS day_no, cnpj_digits, fields AS old_fields FROM daily)
SELECT export_day, cnpj_digits,
    CASE WHEN old_fields IS NULL THEN 'added' WHEN fields IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN array_to_string(
        list_filter(
            [
                'razao_social', 'icao_iata', 'atividades_aereas', 'endereco_sede', 'telefone',
                'e_mail', 'decisao_operacional', 'data_decisao_operacional', 'validade_operacional'
            ],
            lambda field, place: fields[place] IS DISTINCT FROM old_fields[place]
        ),
        ','
    ) END AS changed_fields
FROM daily FULL JOIN earlier USING (day_no, cnpj_digits) JOIN days USING (day_no)
WHERE day_no > 1 AND fields IS DISTINCT FROM old_fields
