"""Company tax IDs (CNPJ): an 8-digit root, a 4-digit branch code and two check digits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, lpad, substring, trim

from lastro.functions.columns import ColumnOrName, null_unless_matches

ROOT_DIGITS = 8
BRANCH_DIGITS = 4
HEAD_OFFICE_BRANCH_CODE = "0001"

# Weights for the first and second check digits in the official modulo-11 algorithm.
FIRST_CHECK_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def tax_root(code: ColumnOrName) -> Column:
    """Trim and zero-pad a root of 1 to 8 digits. Longer codes return null instead of being truncated."""
    return _zero_pad(code, ROOT_DIGITS)


def branch_code(code: ColumnOrName) -> Column:
    """Trim and zero-pad a branch code of 1 to 4 digits."""
    return _zero_pad(code, BRANCH_DIGITS)


def extract_root(tax_id: ColumnOrName) -> Column:
    """Extract the root from a full tax ID."""
    return substring(tax_id, 1, ROOT_DIGITS)


def compute_check_digits(root: str, branch: str) -> Column:
    """Compute the two check digits, given the names of the zero-padded root and branch code columns."""
    return _check_digits_column(
        [*_digit_exprs(root, ROOT_DIGITS), *_digit_exprs(branch, BRANCH_DIGITS)]
    )


def head_office_tax_id(root: str) -> Column:
    """Build the head office's 14-digit tax ID, given the name of the zero-padded root column."""
    check_digits = _check_digits_column(
        [*_digit_exprs(root, ROOT_DIGITS), *HEAD_OFFICE_BRANCH_CODE]
    )
    return concat(root, lit(HEAD_OFFICE_BRANCH_CODE), check_digits)


def _zero_pad(code: ColumnOrName, width: int) -> Column:
    return lpad(null_unless_matches(trim(code), f"[0-9]{{1,{width}}}"), width, "0")


def _digit_exprs(column: str, width: int) -> list[str]:
    return [
        f"(ascii(substr(`{column}`, {position}, 1)) - ascii('0'))"
        for position in range(1, width + 1)
    ]


def _check_digits_column(digits: Sequence[str]) -> Column:
    first = _modulo_11_expr(digits, FIRST_CHECK_DIGIT_WEIGHTS)
    second = _modulo_11_expr([*digits, first], SECOND_CHECK_DIGIT_WEIGHTS)
    return expr(f"concat(CAST({first} AS STRING), CAST({second} AS STRING))")


def _modulo_11_expr(digits: Sequence[str], weights: Sequence[int]) -> str:
    """Build the SQL for a check digit. `10 * sum % 11 % 10` is 0 if `sum % 11` is below 2, else `11 - sum % 11`."""
    weighted_sum = " + ".join(
        f"{digit} * {weight}" for digit, weight in zip(digits, weights, strict=True)
    )
    return f"(10 * ({weighted_sum}) % 11 % 10)"
