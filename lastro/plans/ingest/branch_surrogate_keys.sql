-- Branches numbered in order of first appearance, with the load that numbered them.
WITH branches AS (SELECT cnpj, sequencial_cnpj, min(day) AS first_seen FROM {{ dated_branches }} GROUP BY ALL),
mark AS (SELECT max(load_date) FROM dw_load_control WHERE table_name = 'dim_endereco' AND data_type = 'agencia')
SELECT row_number() OVER (ORDER BY first_seen, cnpj, sequencial_cnpj) AS id, *,
    CASE WHEN first_seen <= (SELECT * FROM mark) THEN 1 ELSE 2 END AS load_no
FROM branches
