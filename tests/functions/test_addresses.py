"""Tests for address parsing and standardization, using synthetic addresses with hand-computed results."""

from lastro.functions.addresses import (
    expand_street_type,
    house_number,
    strip_leading_symbols,
    strip_trailing_symbols,
)
from lastro.operators.cleaning import split_addresses, standardize_addresses
from lastro.schemas.feeds import BANKS
from tests.support.builders import make_df, table
from tests.support.compare import evaluate_column_function, in_order, collect_sorted

# Raw address and complement, followed by the expected street, number and complement.
ADDRESS_CASES = [
    ("R. DAS FLORES, 120", "", "RUA DAS FLORES", 120, None),
    (
        "AV PAULISTA, 1.374 - 16 ANDAR",
        "TORRE B",
        "AVENIDA PAULISTA",
        1374,
        "16 ANDAR - TORRE B",
    ),
    ("TV. SÃO JOÃO, 45 FUNDOS", None, "TRAVESSA SAO JOAO", 45, "FUNDOS"),
    ("RUA DO PORTO, 9 LOJA", "", "RUA DO PORTO", 9, "LOJA"),
    ("PC DA SÉ 10", "", "PRACA DA SE", 10, None),
    ("PC. MAUA, 1", "", "PC. MAUA", 1, None),
    ("av. brasil, 500", "térreo", "AV. BRASIL", 500, "TERREO"),
    ("RODOVIA BR 101, KM 5", "", "RODOVIA BR 101, KM 5", None, None),
    ("R 7 DE SETEMBRO, 300", "", "RUA 7 DE SETEMBRO, 300", None, None),
    ("RUA DIREITA, 10-20", "", "RUA DIREITA, 10-20", None, None),
    ("SCS QUADRA 2 BLOCO C", "", "SCS QUADRA 2 BLOCO C", None, None),
    ("SBS QUADRA 13 LOTE 3", "SALA 1", "SBS QUADRA 13 LOTE", 3, "SALA 1"),
    ("KM 3 RUA AUGUSTA N 55", "", "KM 3 RUA AUGUSTA N", 55, None),
    ("RUA AUGUSTA Nº 55", "", "RUA AUGUSTA N", 55, None),
    ("RUA WASHINGTON LUIS, 80", "", "RUA WASHINGTON LUIS", 80, None),
    ("RUA DO SOL, S/N", "", "RUA DO SOL, S/N", None, None),
    ("RUA LONGA, 99999999999 ÁREA B", "", "RUA LONGA", None, "AREA B"),
    ("...", " ", None, None, " "),
    (None, "SALA 1", None, None, "SALA 1"),
]


def test_standardizes_addresses(spark):
    staged_df = make_df(
        spark,
        BANKS.table,
        [{"endereco": row[0], "complemento": row[1]} for row in ADDRESS_CASES],
    )
    cleaned_df = standardize_addresses(staged_df)
    assert collect_sorted(
        cleaned_df, "endereco", "complemento", "street", "number", "complement"
    ) == in_order(ADDRESS_CASES)


def test_normalizes_location_fields_except_neighborhood(spark):
    staged_df = make_df(
        spark,
        BANKS.table,
        [{"bairro": "Sé", "municipio": "Belém", "uf": "pa", "cep": "66-000-000"}],
    )
    cleaned_df = standardize_addresses(staged_df)
    assert collect_sorted(
        cleaned_df, "neighborhood", "city", "state", "postalcode"
    ) == [("Sé", "BELEM", "PA", "66000000")]


def test_expands_street_type_only_as_first_word(spark):
    expected = {
        "R. X": "RUA X",
        "R.X": "R.X",
        " R X": " R X",
        "AV R X": "AVENIDA R X",
        "r X": "r X",
        None: None,
    }
    assert evaluate_column_function(spark, expand_street_type, expected) == expected


def test_dot_is_thousands_separator_only_before_three_digits(spark):
    expected = {
        "1.374": 1374,
        "12.5": 12,
        "1.2345": 1,
        "007": 7,
        "2147483647": 2147483647,
        "2147483.648": None,
    }
    assert evaluate_column_function(spark, house_number, expected) == expected


def test_strips_symbols_but_keeps_accented_letters(spark):
    text = "º, É 2\nANDAR É.ª -"
    assert evaluate_column_function(spark, strip_leading_symbols, [text]) == {
        text: "É 2\nANDAR É.ª -"
    }
    assert evaluate_column_function(spark, strip_trailing_symbols, [text]) == {
        text: "º, É 2\nANDAR É"
    }


def test_extracts_number_at_end_of_very_long_address(spark):
    head = "RUA " + "A, " * 200_000
    split_df = split_addresses(table(spark, "endereco string", [(head + "12 FUNDOS",)]))
    assert collect_sorted(split_df, "head", "number_text", "tail") == [
        (head, "12", " FUNDOS")
    ]
