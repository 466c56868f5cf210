"""Regex patterns for PII in standard formats, and the validation applied to every detection."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# A match counts only if its capture group matched. The first two patterns consume a run of
# characters even when the group fails, to avoid rescanning a long run from every position.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}

# A pattern is skipped unless the text contains at least one of these characters.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"\w ?[\[({]at[\])}] ?\w|\w at \S+ dot \w", re.IGNORECASE
)


class Span(NamedTuple):
    """A half-open range [start, end) of code points. `base` marks spans found by a regex pattern."""

    kind: str
    start: int
    end: int
    base: bool = True


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches, dropping any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if match[1] and is_plausible(kind, match[0])
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether `value` could be PII of the given kind, regardless of formatting."""
    if kind == "email":
        return "@" in value or bool(_OBFUSCATED_EMAIL_PATTERN.search(value))
    digit_groups = re.findall("[0-9]+", value)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            float(octet) <= 255 for octet in digit_groups
        )
    digits = "".join(digit_groups)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15


def _luhn_sum(digits: str) -> int:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted)
