"""Regex-based detection of PII that can be identified by its format alone."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


# The email and IP patterns deliberately also match non-addresses, which _is_valid rejects. This
# keeps the scan linear: a failed match would otherwise be retried from each of its characters.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)
_DIGITS = "0123456789"


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that are valid, grouped by kind."""
    has_at = "@" in text
    has_digit = any(digit in text for digit in _DIGITS)
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if (has_at if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def passes_luhn(digits: str) -> bool:
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return len(octets) == 4 and all(
            (len(octet), octet) <= (3, "255") for octet in octets
        )
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15
