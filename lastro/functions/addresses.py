"""Rules for parsing the street, house number and complement from Brazilian free-text addresses.

Matching is case-sensitive and runs before accent folding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
)

from lastro.functions.columns import ColumnOrName, as_column

# Abbreviations that are expanded when they are the first word of an address.
STREET_TYPE_ABBREVIATIONS = {
    "R": "RUA",
    "R.": "RUA",
    "AV": "AVENIDA",
    "AV.": "AVENIDA",
    "TV": "TRAVESSA",
    "TV.": "TRAVESSA",
    "PC": "PRACA",
}

# A number directly after one of these street types is part of the street name, as in "RUA 7 DE SETEMBRO".
STREET_TYPES = (
    "AREA",
    "ACESSO",
    "ACAMPAMENTO",
    "AEROPORTO",
    "ALAMEDA",
    "AVENIDA",
    "BLOCO",
    "CANAL",
    "CONDOMINIO",
    "DISTRITO",
    "ESTRADA",
    "RUA",
    "VIA",
    "TRAVESSA",
)

# Addresses whose digits are not a house number: highways, number ranges and numbered streets.
HIGHWAY_MARKERS = ("BR ", "BR/", "RODOVIA")
NUMBER_RANGE_PATTERN = "[0-9]-[0-9]"
NUMBERED_STREET_PATTERN = rf"\A(?:{'|'.join(STREET_TYPES)}) [0-9]"

# In each pattern, group 1 captures the text before the house number and group 2 captures the number.
HOUSE_NUMBER_PATTERNS = {
    "lot": r"(?s)\A(.+?LOTE )([0-9]+)",
    "marker": r"(?s)\A(.*?N[ .º]?)([0-9]+)",
    "first_digits": r"\A([^0-9]*+)([0-9]+(?:\.[0-9]+)?)",
}

# A letter, combining mark or number; anything else is a symbol. Excludes º and ª, which Unicode treats as letters.
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}&&[^ºª]]"


def expand_street_type(address: ColumnOrName) -> Column:
    """Expand an abbreviated street type at the start of the address."""
    address = as_column(address)
    remainder = substr(address, instr(address, " "))
    expansions = (
        when(
            address.startswith(f"{abbreviation} "), concat(lit(street_type), remainder)
        )
        for abbreviation, street_type in STREET_TYPE_ABBREVIATIONS.items()
    )
    return coalesce(*expansions, address)


def match_house_number_rule(address: ColumnOrName) -> Column:
    """Return the `HOUSE_NUMBER_PATTERNS` key that applies to an expanded address, or null if it has no house number."""
    address = as_column(address)
    has_block = address.contains("QUADRA")
    has_lot = address.contains("LOTE")
    has_no_number = (
        (has_block & ~has_lot)
        | (address.contains("-") & address.rlike(NUMBER_RANGE_PATTERN))
        | address.rlike(NUMBERED_STREET_PATTERN)
    )
    for marker in HIGHWAY_MARKERS:
        has_no_number |= address.contains(marker)
    has_number_marker = (
        address.contains("N ") | address.endswith("N.") | address.endswith("Nº")
    )
    return (
        when(has_no_number, None)
        .when(has_block, "lot")
        .when(
            has_number_marker & address.rlike(HOUSE_NUMBER_PATTERNS["marker"]), "marker"
        )
        .otherwise("first_digits")
    )


def extract_text_before_number(address: ColumnOrName, rule: ColumnOrName) -> Column:
    """Extract the text before the house number matched by the rule; empty or null if there is no match."""
    return _extract_rule_group(address, rule, 1)


def number_text(address: ColumnOrName, rule: ColumnOrName) -> Column:
    """Extract the raw house number string matched by the rule; empty or null if there is no match."""
    return _extract_rule_group(address, rule, 2)


def house_number(text: ColumnOrName) -> Column:
    """Parse a house number as an integer: `1.374` is 1374 and `12.5` is 12. Return null on overflow."""
    without_thousands_separator = regexp_replace(text, r"\.(?=[0-9]{3}\z)", "")
    return substring_index(without_thousands_separator, ".", 1).try_cast("int")


def strip_leading_symbols(text: ColumnOrName) -> Column:
    """Remove leading punctuation and spaces."""
    return regexp_extract(text, rf"(?s){WORD_CHARACTER}.*", 0)


def strip_trailing_symbols(text: ColumnOrName) -> Column:
    """Remove trailing punctuation and spaces."""
    return regexp_extract(text, rf"(?s)\A.*{WORD_CHARACTER}", 0)


def normalize_postal_code(text: ColumnOrName) -> Column:
    """Remove hyphens from a postal code."""
    return replace(text, lit("-"), lit(""))


def _extract_rule_group(
    address: ColumnOrName, rule: ColumnOrName, group: int
) -> Column:
    """Extract a capture group. One branch per rule keeps each regex a literal, so Spark compiles it only once."""
    branches = (
        when(as_column(rule) == name, regexp_extract(address, pattern, group))
        for name, pattern in HOUSE_NUMBER_PATTERNS.items()
    )
    return coalesce(*branches)
