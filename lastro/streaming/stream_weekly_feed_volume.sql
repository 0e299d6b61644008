-- Rows, institutions and missing addresses per feed and week.
SELECT source, date_trunc('week', data)::DATE AS week_start, count(*) AS row_count,
    count(DISTINCT cnpj) FILTER (trim(cnpj, ' ') != '') AS institutions,
    count(*) FILTER (trim(coalesce(endereco, ''), ' ') = '') AS blank_addresses, max(data) AS last_load
FROM {{ head_office_rows }}
WHERE data IS NOT NULL
GROUP BY ALL
