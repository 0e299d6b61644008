from random import Random

from lastro.functions.tax_ids import (
    branch_code,
    compute_check_digits,
    head_office_tax_id,
    tax_root,
)
from tests.support.builders import table
from tests.support.compare import evaluate_column_function


def reference_check_digits(base: str) -> str:
    """Compute CNPJ check digits with the official mod-11 algorithm: weights cycle from 2 to 9, right to left."""
    for _ in range(2):
        remainder = (
            sum(
                int(digit) * (2 + position % 8)
                for position, digit in enumerate(reversed(base))
            )
            % 11
        )
        base += str(0 if remainder < 2 else 11 - remainder)
    return base[-2:]


def test_tax_root_is_zero_padded_and_never_truncated(spark):
    expected = {"1": "00000001", " 123 ": "00000123", "12345678": "12345678"}
    expected |= dict.fromkeys(
        [None, "", " ", "12A", "1.234", "123456789", "12\n", "١٢"]
    )
    assert evaluate_column_function(spark, tax_root, expected) == expected


def test_branch_codes_have_four_digits(spark):
    expected = {"7": "0007", "0012": "0012", "12345": None}
    assert evaluate_column_function(spark, branch_code, expected) == expected


def test_builds_head_office_tax_id_from_root(spark):
    expected = {
        "00000000": "00000000000191",
        "00000001": "00000001000136",
        "12345678": "12345678000195",
        None: None,
    }
    assert evaluate_column_function(spark, head_office_tax_id, expected) == expected


def test_check_digits_match_reference_implementation(spark):
    rng = Random(1)
    ids = [
        (f"{rng.randrange(10**8):08}", f"{rng.randrange(10**4):04}") for _ in range(500)
    ]
    result_df = table(spark, "root string, branch string", ids).withColumn(
        "digits", compute_check_digits("root", "branch")
    )
    assert [row.digits for row in result_df.collect()] == [
        reference_check_digits(root + branch) for root, branch in ids
    ]
