-- All dated statements, numbered by tax ID descending.
SELECT row_number() OVER (ORDER BY tax_id DESC, period, instituicao, tc, conglomerado, lucro_liquido_soma_g_h_i)
        AS position,
    tax_id AS cnpj, period, instituicao, tc, conglomerado, lucro_liquido_soma_g_h_i AS net_income
FROM {{ statements_with_tax_id }}
WHERE period IS NOT NULL
