import unicodedata

from lastro.functions.columns import record_hash
from lastro.functions.text import digits_to_int, fold, is_filled, normalize
from tests.support.builders import table
from tests.support.compare import evaluate_column_function


def test_fold_uppercases_and_strips_only_accents(spark):
    expected = {
        "Ação nº 1ª": "ACAO NO 1A",
        unicodedata.normalize("NFD", "São João"): "SAO JOAO",
        " a\N{NO-BREAK SPACE}–ø ": " A\N{NO-BREAK SPACE}–Ø ",
        "\N{COMBINING TILDE}": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, fold, expected) == expected


def test_normalize_trims_only_ascii_spaces(spark):
    expected = {" é  b ": "E  B", "\té": "\tE", "   ": None}
    assert evaluate_column_function(spark, normalize, expected) == expected


def test_is_filled_is_false_for_null_empty_or_spaces(spark):
    expected = {None: False, "": False, "  ": False, "\t": True, "0": True}
    assert evaluate_column_function(spark, is_filled, expected) == expected


def test_digits_to_int_accepts_only_plain_digits(spark):
    expected = {"007": 7, "999999999": 999999999} | dict.fromkeys(
        ["1234567890", " 1", "-1", "1.0", ""]
    )
    assert evaluate_column_function(spark, digits_to_int, expected) == expected


def test_record_hash_does_not_collide_on_similar_records(spark):
    records = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1", "b"),
        ("a", "1:b"),
        ("-1", None),
        (None, None),
    ]
    hashes_df = table(spark, "x string, y string", records * 2).select(
        record_hash(["x", "y"])
    )
    assert hashes_df.dropna().distinct().count() == len(records)


def test_fold_is_consistent_for_composed_and_decomposed_latin_letters(spark):
    letters = [
        letter
        for letter in map(chr, range(0x2200))
        if unicodedata.name(letter, "").startswith("LATIN")
    ]
    folded = evaluate_column_function(
        spark,
        fold,
        {*letters, *(unicodedata.normalize("NFD", letter) for letter in letters)},
    )
    assert [
        letter
        for letter in letters
        if folded[letter] != folded[unicodedata.normalize("NFD", letter)]
    ] == []
    assert (folded["Ǽ"], folded["ǿ"]) == ("Æ", "Ø")
