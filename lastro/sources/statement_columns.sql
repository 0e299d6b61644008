-- The rows of `parsed`, with their `fields` and `amounts` spread over the statement columns.
SELECT
    * EXCLUDE (line, separator, fields, amounts),
    fields[1] AS instituicao,
    fields[2] AS codigo,
    fields[3] AS conglomerado,
    fields[4] AS codigo_conglomerado_financeiro,
    fields[5] AS codigo_conglomerado_prudencial,
    fields[6] AS tcb,
    fields[7] AS tc,
    fields[8] AS ti,
    fields[9] AS cidade,
    fields[10] AS uf,
    fields[11] AS data,
    amounts[12] AS rendas_operacoes_credito_a1,
    amounts[13] AS rendas_operacoes_arrendamento_mercantil_a2,
    amounts[14] AS rendas_operacoes_com_tvm_a3,
    amounts[15] AS rendas_operacoes_instrumentos_financeiros_derivativos_a4,
    amounts[16] AS resultado_operacoes_cambio_a5,
    amounts[17] AS rendas_aplicacoes_compulsorias_a6,
    amounts[18] AS receitas_intermediacao_financeira_soma_a1_a2_a3_a4_a5_a6,
    amounts[19] AS despesas_captacao_b1,
    amounts[20] AS despesas_obrigacoes_por_emprestimos_e_repasses_b2,
    amounts[21] AS despesas_operacoes_arrendamento_mercantil_b3,
    amounts[22] AS resultado_operacoes_cambio_b4,
    amounts[23] AS resultado_de_provisao_para_creditos_dificil_liquidacao_b5,
    amounts[24] AS despesas__intermediacao_financeira_soma_b1_b2_b3_b4_b5,
    amounts[25] AS resultao_intermediacao_financeira_c_soma_a_b,
    amounts[26] AS rendas_prestacao_servico_d1,
    amounts[27] AS rendas_tarifas_bancarias_d2,
    amounts[28] AS despesas_de_pessoal_d3,
    amounts[29] AS despesas_administrativas_d4,
    amounts[30] AS despesas_tributarias_d5,
    amounts[31] AS resultado_de_participacoes_d6,
    amounts[32] AS outras_receitas_operacionais_d7,
    amounts[33] AS outras_receitas_operacionais_d8,
    amounts[34] AS soma_d1_d2_d3_d4_d5_d6_d7_d8,
    amounts[35] AS resultado_operacional_soma_c_d,
    amounts[36] AS resultado_nao_operacional_f,
    amounts[37] AS g,
    amounts[38] AS imposto_renda_contribuicao_social_h,
    amounts[39] AS participacao_lucros_i,
    amounts[40] AS lucro_liquido_soma_g_h_i,
    amounts[41] AS juros_capital_social_cooperativas_k
FROM parsed
