"""Rule-based detectors for the base PII kinds. Each uses a regex and a validator, and needs no model."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of the given `kind`, from character offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


# Maps each kind to (regex, validator). The email and IP patterns avoid quadratic rescanning of long runs of letters
# or digits. For email, a run without a domain still matches and is then rejected by the validator.
BASE_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        # Skip the email pattern if there is no "@": it would match every word, and every match would fail validation.
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
