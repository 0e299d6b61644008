-- Roots that are referred to but not in the registry.
WITH referring AS (
    SELECT source, CASE WHEN regexp_full_match(trim(cnpj, ' '), '[0-9]{1,8}') THEN lpad(trim(cnpj, ' '), 8,
        '0') END AS root
    FROM {{ address_rows }}
    UNION ALL SELECT 'demonstracao_resultado_receita_lucro', root FROM {{ statement_rows }}
)
SELECT source, root, count(*) AS row_count
FROM referring ANTI JOIN {{ registry_rows }} USING (root)
WHERE root IS NOT NULL
GROUP BY ALL
