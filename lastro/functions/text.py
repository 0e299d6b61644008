"""String trimming, blank checks and accent folding."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    octet_length,
    translate,
    trim,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column, null_unless_matches

# Unicode blocks with precomposed Latin letters, and the block of combining accents.
LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00), range(0x2100, 0x2150))
COMBINING_ACCENTS = range(0x0300, 0x0370)
ORDINAL_INDICATORS = {"º": "O", "ª": "A"}


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin letter to the base letter of its NFD decomposition."""
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for block in LATIN_BLOCKS
        for code in block
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base != letter and "LATIN" in unicodedata.name(base)
    }


_REPLACEMENTS = _build_base_letter_map() | ORDINAL_INDICATORS
# `translate` deletes characters that have no replacement, which strips the combining accents.
_FOLD_FROM = "".join(_REPLACEMENTS) + "".join(map(chr, COMBINING_ACCENTS))
_FOLD_TO = "".join(_REPLACEMENTS.values())


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return non_empty(trim(text))


def is_filled(text: ColumnOrName) -> Column:
    """Return true unless the string is null, empty or only spaces. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (trim(text) != "")


def fold(text: ColumnOrName) -> Column:
    """Uppercase, strip accents and map º and ª to O and A. Other characters are kept; empty strings become null."""
    text = as_column(text)
    upper = F.upper(text)
    is_ascii = length(text) == octet_length(text)
    return non_empty(
        when(is_ascii, upper).otherwise(translate(upper, _FOLD_FROM, _FOLD_TO))
    )


def normalize(text: ColumnOrName) -> Column:
    """Trim and fold, so that strings differing only in case, accents or surrounding spaces compare equal."""
    return fold(trim(text))


def digits_to_int(text: ColumnOrName) -> Column:
    """Cast a string of 1 to 9 digits to int. Return null for any other input."""
    return null_unless_matches(text, "[0-9]{1,9}").cast("int")


def digits_to_long(text: ColumnOrName) -> Column:
    """Cast a string of 1 to 18 digits to bigint. Return null for any other input."""
    return null_unless_matches(text, "[0-9]{1,18}").cast("bigint")
