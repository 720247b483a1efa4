"""Regex-based detection of PII in standard formats. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
# Luhn lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span of type ``kind``, covering the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched independently, left to right and without overlaps. A match that fails
    validation is discarded entirely. Spans are sorted by start offset, then by kind.
    """
    spans = [Span("email", *offsets) for offsets in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum of ``digits``, doubling every second digit from the right."""
    return sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2]
    )


def is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, scanning outwards from each @ to avoid retrying at every letter."""
    prev_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _is_ip(match: str) -> bool:
    return all(map(is_octet, match.split(".")))


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15
