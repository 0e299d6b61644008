-- Roots declared under more than one tax ID.
SELECT root, count(DISTINCT cnpj) AS tax_ids, min(cnpj) AS least_tax_id, max(cnpj) AS greatest_tax_id
FROM {{ registry_rows }}
WHERE root IS NOT NULL
GROUP BY root
HAVING tax_ids > 1
