-- Branches whose declared check digits are missing or wrong.
WITH numbered AS (SELECT *, root || branch_code AS base FROM {{ branch_rows }} WHERE base IS NOT NULL)
SELECT root, branch_code, digitos_verificadores_cnpj AS declared, tax_id[13:] AS expected, count(*) AS row_count
FROM {{ with_tax_id }}
WHERE declared IS DISTINCT FROM expected
GROUP BY ALL
