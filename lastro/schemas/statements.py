"""Schemas for quarterly income statements: columns, line items and source files."""

from __future__ import annotations

from lastro.schemas.spec import TableSpec, string_columns

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"

# The columns that describe a statement, in report order.
DESCRIPTOR_COLUMNS = (
    "instituicao",
    "codigo",
    "conglomerado",
    "codigo_conglomerado_financeiro",
    "codigo_conglomerado_prudencial",
    "tcb",
    "tc",
    "ti",
    "cidade",
    "uf",
    "data",
)

# Maps line item codes to column names, in report order and spelled as stored. Costs are negative.
LINE_ITEMS = {
    "a1": "rendas_operacoes_credito_a1",
    "a2": "rendas_operacoes_arrendamento_mercantil_a2",
    "a3": "rendas_operacoes_com_tvm_a3",
    "a4": "rendas_operacoes_instrumentos_financeiros_derivativos_a4",
    "a5": "resultado_operacoes_cambio_a5",
    "a6": "rendas_aplicacoes_compulsorias_a6",
    "a": "receitas_intermediacao_financeira_soma_a1_a2_a3_a4_a5_a6",
    "b1": "despesas_captacao_b1",
    "b2": "despesas_obrigacoes_por_emprestimos_e_repasses_b2",
    "b3": "despesas_operacoes_arrendamento_mercantil_b3",
    "b4": "resultado_operacoes_cambio_b4",
    "b5": "resultado_de_provisao_para_creditos_dificil_liquidacao_b5",
    "b": "despesas__intermediacao_financeira_soma_b1_b2_b3_b4_b5",
    "c": "resultao_intermediacao_financeira_c_soma_a_b",
    "d1": "rendas_prestacao_servico_d1",
    "d2": "rendas_tarifas_bancarias_d2",
    "d3": "despesas_de_pessoal_d3",
    "d4": "despesas_administrativas_d4",
    "d5": "despesas_tributarias_d5",
    "d6": "resultado_de_participacoes_d6",
    "d7": "outras_receitas_operacionais_d7",
    "d8": "outras_receitas_operacionais_d8",
    "d": "soma_d1_d2_d3_d4_d5_d6_d7_d8",
    "e": "resultado_operacional_soma_c_d",
    "f": "resultado_nao_operacional_f",
    "g": "g",
    "h": "imposto_renda_contribuicao_social_h",
    "i": "participacao_lucros_i",
    "j": "lucro_liquido_soma_g_h_i",
    "k": "juros_capital_social_cooperativas_k",
}

# Maps each subtotal to the line items that should sum to it.
SUBTOTALS = {
    "a": ("a1", "a2", "a3", "a4", "a5", "a6"),
    "b": ("b1", "b2", "b3", "b4", "b5"),
    "c": ("a", "b"),
    "d": ("d1", "d2", "d3", "d4", "d5", "d6", "d7", "d8"),
    "e": ("c", "d"),
    "j": ("g", "h", "i"),
}

MEASURES = tuple(LINE_ITEMS.values())
REVENUE_COLUMNS = tuple(
    LINE_ITEMS[code] for code in ("a1", "a2", "a3", "a4", "a5", "a6", "d1", "d2", "d7")
)
CREDIT_REVENUE = LINE_ITEMS["a1"]
NET_INCOME = LINE_ITEMS["j"]

STATEMENTS = TableSpec(
    "demonstracao_resultado_receita_lucro",
    string_columns(DESCRIPTOR_COLUMNS) | dict.fromkeys(MEASURES, AMOUNT_TYPE),
)

# One row per downloaded file, with its full text content.
STATEMENT_FILES = TableSpec(
    "statement_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "downloaded_at": "timestamp_ntz",
        "content": "string",
    },
)

# One row per line of each loaded report, plus a marker row per report with a null `line_no`. The marker records
# which download is stored, and lets an empty download delete the previous download's lines on upsert.
REPORT_KEY = ("folder", "file_name")
REPORTS = TableSpec(
    "statement_reports",
    {**STATEMENT_FILES.types_without("content"), "line_no": "int", **STATEMENTS.types},
    key=REPORT_KEY,
)
