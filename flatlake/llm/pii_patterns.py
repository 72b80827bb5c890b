"""Detect standard PII formats with regex patterns and validation rules. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from flatlake.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind ensures that a match starts only at the first digit of a run.
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches for each kind, in ``PII_KINDS`` order.

    IP octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check, and phone numbers
    must have 8 to 15 digits. A match that fails validation is dropped without retrying its substrings.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching each domain and extending left, to avoid testing every word as a local part."""
    min_start = 0
    for domain in DOMAIN_PATTERN.finditer(text) if "@" in text else ():
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15
