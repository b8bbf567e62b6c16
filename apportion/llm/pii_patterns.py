"""High-confidence PII detection using regex patterns and validators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NUMBER_PATTERNS = {
    # A match that fails at the first digit of a run also fails at every later digit, so the lookbehind skips those.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans sorted by start, then in ``PATTERN_KINDS`` order.

    Matches are leftmost and do not overlap within a kind, but different kinds may overlap. A match that fails
    validation is dropped without retrying its substrings. Runs in time linear in the length of the text.
    """
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern in _NUMBER_PATTERNS.items():
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if _VALIDATORS[kind](match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in _NON_DIGIT_PATTERN.split(text)]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(text: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", text)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def is_international_number(text: str) -> bool:
    return 10 <= len(_NON_DIGIT_PATTERN.sub("", text)) <= 15


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


_VALIDATORS = {
    "ip": is_ip_address,
    "card": is_card_number,
    "phone": is_international_number,
}


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, searching outwards from each @ to avoid quadratic rescanning of long runs of letters."""
    scan_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        scan_start = domain.end() if start < domain.start() else domain.start()
