"""Detection of direct identifiers in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    # Normalised value, identical across all formats of the same address or number.
    entity: str


# The email and IP patterns also match a prefix without the rest of the address. This consumes it in one
# step, whereas a plain search would retry from each of its characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, grouped by kind, in linear time."""
    if "@" in text:
        yield from (
            Mention(*match.span(), "email", match[0].lower())
            for match in _EMAIL.finditer(text)
            if match[1]
        )
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if match[1] and all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield Mention(*match.span(), "ip", ".".join(octets))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Mention(*match.span(), "card", digits)
    for match in _PHONE.finditer(text):
        if 9 <= len(digits := _extract_digits(match[0])) <= 15:
            yield Mention(*match.span(), "phone", f"+{digits}")


def _extract_digits(number: str) -> str:
    return "".join(_DIGIT.findall(number))


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
