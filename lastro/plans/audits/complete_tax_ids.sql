-- Every institution code with its root and head-office tax ID.
WITH numbered AS (
    SELECT *, root || '0001' AS base
    FROM (SELECT cnpj_raiz AS code, root FROM {{ registry_rows }} UNION SELECT codigo, root FROM {{ statement_rows }})
)
SELECT code, root, tax_id AS cnpj FROM {{ with_tax_id }} WHERE code IS NOT NULL
