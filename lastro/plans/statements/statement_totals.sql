-- Clean statements with their revenue and net income, nulls as 0.
SELECT *,
    coalesce(rendas_operacoes_credito_a1, 0)
        + coalesce(rendas_operacoes_arrendamento_mercantil_a2, 0)
        + coalesce(rendas_operacoes_com_tvm_a3, 0)
        + coalesce(rendas_operacoes_instrumentos_financeiros_derivativos_a4, 0)
        + coalesce(resultado_operacoes_cambio_a5, 0)
        + coalesce(rendas_aplicacoes_compulsorias_a6, 0)
        + coalesce(rendas_prestacao_servico_d1, 0)
        + coalesce(rendas_tarifas_bancarias_d2, 0)
        + coalesce(outras_receitas_operacionais_d7, 0) AS own_revenue,
    coalesce(lucro_liquido_soma_g_h_i, 0) AS own_income
FROM {{ clean_statements }}
