-- Revenue, its sources and profit per period, entity type and control type.
SELECT period AS date, entity_type, control_type, count(*) AS institutions, sum(own_revenue)::DECIMAL(30, 2) AS revenue,
    sum(coalesce(rendas_operacoes_credito_a1, 0))::DECIMAL(30, 2) AS credit_revenue,
    sum(coalesce(rendas_prestacao_servico_d1, 0) + coalesce(rendas_tarifas_bancarias_d2, 0))::DECIMAL(30, 2)
        AS fee_revenue,
    sum(own_income)::DECIMAL(30, 2) AS net_income, net_income::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin
FROM {{ statement_totals }}
LEFT JOIN {{ company_dimension }}
    ON cnpj[:8] = root AND period BETWEEN registration_date AND coalesce(date_end, 'infinity')
GROUP BY period, entity_type, control_type
