"""Rule-based PII detection using regular expressions and checksums."""

import re
from collections.abc import Callable

Finding = tuple[str, int, int]
"""A PII span as (kind, start, stop), where the range is half-open and in code points."""


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_valid_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter characters, regex, validator). A match needs one of those characters.
# To avoid quadratic time, a failed match is never retried within the same run of characters:
# the email regex consumes the whole run, and the IP regex uses a negative lookbehind.
_PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (
        "0123456789",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_valid_ip_address,
    ),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_matches(text: str) -> list[Finding]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
