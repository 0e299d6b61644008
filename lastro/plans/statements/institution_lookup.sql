-- The identities under which one tax ID has reported.
SELECT tax_id AS cnpj, instituicao, tc, conglomerado, min(period) AS first_period, max(period) AS last_period,
    count(DISTINCT period) AS periods
FROM {{ statements_with_tax_id }}
WHERE tax_id = '99000417000111' AND period IS NOT NULL
GROUP BY ALL
