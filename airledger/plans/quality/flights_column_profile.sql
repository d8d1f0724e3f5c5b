SELECT strftime(received_at, '%Y%m') AS received_month, column_name, count(*) AS records,
    count(*) FILTER (content IS NULL) AS null_values,
    count(*) FILTER (content = '') AS empty_values,
    count(DISTINCT content) AS distinct_values,
    min(nullif(content, '')) AS min_value, max(nullif(content, '')) AS max_value,
    max(length(content))::INTEGER AS max_length
FROM flights_raw UNPIVOT INCLUDE NULLS (
    content FOR column_name IN (COLUMNS(* EXCLUDE (record_id, source_file, received_at)))
)
GROUP BY ALL
