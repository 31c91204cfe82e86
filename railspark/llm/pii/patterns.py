"""Regex-based PII detection and validation for emails, IP addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span of type `kind`, covering the code point offsets [`start`, `end`)."""

    kind: str
    start: int
    end: int


# Each pattern scans a run of characters only once, which keeps matching linear: the email domain is
# optional and validated afterwards, and an IP address can only start at the first digit of a run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def match_patterns(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches, grouped by kind and ordered by start.

    A match that fails validation is dropped without retrying a shorter match.
    """
    spans = []
    if "@" in text:
        spans += [Span("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if any(digit in text for digit in "0123456789"):
        for kind, pattern, is_valid in _NUMERIC_PATTERNS:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15


_NUMERIC_PATTERNS = [
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
]
