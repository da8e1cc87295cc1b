"""Rule-based PII detection with regexes and checksums, and validation of model-predicted spans."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# Only try to match at the start of a character run, which finds the same matches in linear time.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBERS = re.compile(r"\+?[0-9][ ().+0-9-]*[0-9]")
_VALUE_END = re.compile(r" |$")
# Longer numeric runs are treated as tables, where some split would pass validation by chance.
_MAX_NUMBER_RUN_LENGTH = 100

_MAX_EMAIL_LENGTH = 254
_AT_SIGN = re.compile(r"\w ?(@|[\[({]at[\])}]) ?\w.*(\.|dot).*\w", re.IGNORECASE)
_GROUPED_DIGITS = re.compile(r"[+(]?[0-9]+([ ()./-]{1,2}[0-9]+)+")
_RANDOM_STRING = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{16,}")


def rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost, non-overlapping matches that are valid, grouped by kind."""
    return [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _RULES.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def add_tagged(text: str, base: Sequence[Span], tagged: Sequence[Span]) -> list[Span]:
    """Merge rule-based spans with valid, non-overlapping model spans, sorted by kind and start."""
    spans = list(base)
    covered = _coverage_mask(text, base)
    for span in _validate_tagged_spans(text, tagged) if tagged else ():
        if 1 not in covered[span.start : span.end]:
            spans.append(span)
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _coverage_mask(text: str, spans: Sequence[Span]) -> bytearray:
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _validate_tagged_spans(text: str, tagged: Sequence[Span]) -> Iterator[Span]:
    """Yield the valid values within tagged numeric runs, then the plausible tagged spans.

    Numeric runs are split because the rules match adjacent values as a single value.
    """
    is_tagged = _coverage_mask(text, tagged)
    for start, end in (run.span() for run in _NUMBERS.finditer(text)):
        if end - start <= _MAX_NUMBER_RUN_LENGTH and 1 in is_tagged[start:end]:
            yield from _split_adjacent_values(text, start, end)
    yield from (
        span for span in tagged if _is_plausible(span.kind, text[span.start : span.end])
    )


def _split_adjacent_values(text: str, start: int, end: int) -> list[Span]:
    """Split ``text[start:end]`` at spaces into values that each pass a rule, or return ``[]``."""
    for split_at in (
        boundary.start() for boundary in _VALUE_END.finditer(text, start, end)
    ):
        for kind, (_, pattern, is_valid) in _RULES.items():
            if pattern.fullmatch(text[start:split_at]) and is_valid(
                text[start:split_at]
            ):
                remaining = (
                    _split_adjacent_values(text, split_at + 1, end)
                    if split_at < end
                    else []
                )
                if remaining or split_at == end:
                    return [Span(kind, start, split_at), *remaining]
    return []


def _is_plausible(kind: str, value: str) -> bool:
    """Check whether a model-tagged value has a plausible format for its kind."""
    match kind:
        case "email":
            return len(value) <= _MAX_EMAIL_LENGTH and bool(_AT_SIGN.search(value))
        case "ip":
            return _is_ip_address(value)
        case "card":
            return bool(
                _GROUPED_DIGITS.fullmatch(value) or value.isdigit()
            ) and _is_card(value)
        case "phone":
            is_grouped = bool(_GROUPED_DIGITS.fullmatch(value))
            return is_grouped and _is_phone(value) and not _IP.match(value)
        case _:
            return bool(_RANDOM_STRING.fullmatch(value))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return value.count(".") + value.count(":") >= 3


# Maps each kind to (required substring, pattern, validator).
_RULES: dict[str, tuple[str, re.Pattern | regex.Pattern, Callable[[str], bool]]] = {
    "email": ("@", _EMAIL, bool),
    "ip": (".", _IP, _has_valid_octets),
    "card": ("", _CARD, _is_card),
    "phone": ("+", _PHONE, _is_phone),
}
