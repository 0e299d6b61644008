-- Each clean statement with the dimension rows that are valid on its date.
WITH numbered AS (SELECT *, root || '0001' AS base FROM {{ clean_statements }})
SELECT (root || strftime(period, '%Y%m'))::BIGINT AS id, tax_id AS cnpj, period AS date, address.id AS address_id,
    company.id AS company_id, membership.id AS conglomerate_id, address.registration_date AS address_from,
    company.registration_date AS company_from, membership.name AS conglomerate_name,
    rendas_operacoes_credito_a1 AS credit_operations_revenue,
    rendas_operacoes_arrendamento_mercantil_a2 AS leasing_operations_revenue,
    rendas_operacoes_com_tvm_a3 AS tvm_operations_revenue,
    rendas_operacoes_instrumentos_financeiros_derivativos_a4 AS derivatives_operations_revenue,
    resultado_operacoes_cambio_a5 AS foreign_exchange_operations_revenue,
    rendas_aplicacoes_compulsorias_a6 AS compulsory_applications_revenue,
    rendas_prestacao_servico_d1 AS service_provision_revenue,
    rendas_tarifas_bancarias_d2 AS bank_fee_revenue,
    outras_receitas_operacionais_d7 AS other_operating_revenues,
    lucro_liquido_soma_g_h_i AS net_income
FROM {{ with_tax_id }}
LEFT JOIN {{ address_dimension }} AS address
    ON address.cnpj = root AND period BETWEEN address.registration_date AND coalesce(address.date_end, 'infinity')
LEFT JOIN {{ company_dimension }} AS company
    ON company.cnpj = tax_id AND period BETWEEN company.registration_date AND coalesce(company.date_end, 'infinity')
LEFT JOIN {{ conglomerate_dimension }} AS membership
    ON institution_cnpj = tax_id AND institution_name IS NOT DISTINCT FROM instituicao AND name = conglomerado
