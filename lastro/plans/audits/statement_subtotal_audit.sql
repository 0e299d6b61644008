-- The gaps between each subtotal and the sum of its lines, per period.
WITH statements AS {{ statement_rows }},
gaps (period, subtotal, gap) AS (
    SELECT period, 'a', abs(receitas_intermediacao_financeira_soma_a1_a2_a3_a4_a5_a6 - (
        rendas_operacoes_credito_a1 + rendas_operacoes_arrendamento_mercantil_a2 + rendas_operacoes_com_tvm_a3
            + rendas_operacoes_instrumentos_financeiros_derivativos_a4 + resultado_operacoes_cambio_a5
            + rendas_aplicacoes_compulsorias_a6
    ))
    FROM statements
    UNION ALL
    SELECT period, 'b', abs(despesas__intermediacao_financeira_soma_b1_b2_b3_b4_b5 - (
        despesas_captacao_b1 + despesas_obrigacoes_por_emprestimos_e_repasses_b2
            + despesas_operacoes_arrendamento_mercantil_b3 + resultado_operacoes_cambio_b4
            + resultado_de_provisao_para_creditos_dificil_liquidacao_b5
    ))
    FROM statements
    UNION ALL
    SELECT period, 'c', abs(resultao_intermediacao_financeira_c_soma_a_b - (
        receitas_intermediacao_financeira_soma_a1_a2_a3_a4_a5_a6
            + despesas__intermediacao_financeira_soma_b1_b2_b3_b4_b5
    ))
    FROM statements
    UNION ALL
    SELECT period, 'd', abs(soma_d1_d2_d3_d4_d5_d6_d7_d8 - (
        rendas_prestacao_servico_d1 + rendas_tarifas_bancarias_d2 + despesas_de_pessoal_d3
            + despesas_administrativas_d4 + despesas_tributarias_d5 + resultado_de_participacoes_d6
            + outras_receitas_operacionais_d7 + outras_receitas_operacionais_d8
    ))
    FROM statements
    UNION ALL
    SELECT period, 'e', abs(resultado_operacional_soma_c_d - (
        resultao_intermediacao_financeira_c_soma_a_b + soma_d1_d2_d3_d4_d5_d6_d7_d8
    ))
    FROM statements
    UNION ALL
    SELECT period, 'j', abs(lucro_liquido_soma_g_h_i - (
        g + imposto_renda_contribuicao_social_h + participacao_lucros_i
    ))
    FROM statements
)
SELECT period, subtotal, count(gap) AS checked, count(*) - count(gap) AS skipped, count(*) FILTER (gap > 1) AS broken,
    count(*) FILTER (gap > 0 AND gap <= 1) AS rounded, max(gap)::DECIMAL(30, 2) AS max_gap
FROM gaps
GROUP BY ALL
