"""Detect email addresses, IP addresses, card numbers and phone numbers in a text."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range [start, end) of text, measured in code points."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_email(value: str) -> bool:
    return "@" in value


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


# The regex and validator for each kind of PII. The email and IP patterns also match their leading run of
# characters alone, which the validator then rejects. This finds the same addresses as requiring the full
# pattern, but scans a long run once instead of retrying from each of its characters.
DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
# Any text with a valid match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
