"""Detect personal data (PII) in a single text using anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. Each anchor
maps to a parser that expands it to the full match and validates the result. Parsers never rescan
input they have consumed, so runtime is linear in the text length, even for adversarial input.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cache
from typing import NamedTuple

import ahocorasick


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range a parser consumed. Later anchors of the same kind before ``end`` are skipped."""

    start: int
    end: int
    is_valid: bool


# Parsers take the lower-cased text, the anchor's start and end, and the leftmost offset to scan.
_Parser = Callable[[str, int, int, int], _ParseResult | None]

_ALPHANUMERIC = string.ascii_lowercase + string.digits
_LOCAL_PART_CHARS = _ALPHANUMERIC + "._%+-"
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)+")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_CHARS = re.compile(r"[ ().0-9-]*")
_USER_INFO = re.compile(r"[^\s/?#@:]++(?::[^\s/?#@]*+)?(?=@[a-z0-9\[])")
_COLON_HEX = re.compile(r"[0-9a-f:]*")
_KEYWORD_SEPARATOR = r"[\"']?(?: (?:number|no\.?|is))*[ :=#]{1,4}[\"']?"
_IBAN = re.compile(_KEYWORD_SEPARATOR + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SEPARATOR + r"(([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4}))(?![0-9])"
)
_ACCOUNT = re.compile(_KEYWORD_SEPARATOR + r"([0-9](?:[ -]?[0-9]){5,16})(?![ -]?[0-9])")
_SECRET = re.compile(r"[\"']? ?[:=] ?[\"']?([^\s\"',;]{8,})")
_ACCESS_KEY = re.compile(r"[a-z0-9]{16}(?![a-z0-9])")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![a-z0-9.-])[0-9]{1,5}[a-z]?(?: [a-z]+\.?){1,3}\Z"
)
_MAX_ADDRESS_LENGTH = 64


def _extend_left(text: str, start: int, floor: int, allowed_chars: str) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _is_inside_word(text: str, offset: int) -> bool:
    return (
        0 < offset < len(text) and text[offset - 1].isalnum() and text[offset].isalnum()
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    span_start = _extend_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        _ParseResult(span_start, domain.end(), True)
        if span_start < start and domain
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _DOTTED_NUMBERS.match(text, _extend_left(text, start, floor, string.digits))
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )
    return _ParseResult(*match.span(), is_valid)


def _parse_card_number(text: str, start: int, end: int, floor: int) -> _ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0]) if 16 <= len(match[0]) <= 37 else []
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return _ParseResult(*match.span(), 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult:
    suffix = _PHONE_CHARS.match(text, end)[0].rstrip(" ().-")
    return _ParseResult(
        start, end + len(suffix), 8 <= 1 + len(_extract_digits(suffix)) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _ParseResult:
    span_start = _extend_left(text, start, floor, string.hexdigits)
    span_end = _COLON_HEX.match(text, start).end()
    if (
        text.count(":", span_start, span_end) >= 2
        and len(_extract_digits(text[span_start:span_end])) >= 2
    ):
        with suppress(ValueError):
            ipaddress.IPv6Address(text[span_start:span_end])
            is_valid = not _is_inside_word(text, span_start) and not _is_inside_word(
                text, span_end
            )
            return _ParseResult(span_start, span_end, is_valid)
    return _ParseResult(span_start, span_end, False)


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _USER_INFO.match(text, end)
    return match and _ParseResult(*match.span(), True)


def _parse_iban(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    match = _IBAN.match(text, end)
    if not match:
        return None
    # Trailing words can look like more IBAN groups, so use the checksum to find the end.
    for span_end in range(match.end(1), match.start(1) + 14, -1):
        iban = text[match.start(1) : span_end].replace(" ", "")
        checksum = (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
        )
        if (
            checksum == 1
            and text[span_end - 1] != " "
            and not _is_inside_word(text, span_end)
        ):
            return _ParseResult(match.start(1), span_end, len(iban) >= 15)
    return None


def _parse_ssn(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    match = _SOCIAL_SECURITY.match(text, end)
    if not match or _is_inside_word(text, start):
        return None
    area, group, serial = map(int, match.group(2, 3, 4))
    return _ParseResult(
        *match.span(1), 0 < area < 900 and area != 666 and group > 0 and serial > 0
    )


def _parse_account_number(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _ACCOUNT.match(text, end)
    return match and _ParseResult(*match.span(1), not _is_inside_word(text, start))


def _parse_secret(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    match = _SECRET.match(text, end)
    return match and _ParseResult(*match.span(1), not match[1].rstrip(".").isalpha())


def _parse_access_key(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _ACCESS_KEY.match(text, end)
    return match and _ParseResult(start, match.end(), not _is_inside_word(text, start))


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(floor, start - _MAX_ADDRESS_LENGTH), start
    )
    return match and _ParseResult(match.start(), end, not _is_inside_word(text, end))


# Maps each PII kind to its parser and anchors. Spans are reported in this order.
_PARSERS_BY_KIND: dict[str, tuple[_Parser, Sequence[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (
        _parse_ipv4,
        [f"{left}.{right}" for left in string.digits for right in string.digits],
    ),
    "card": (_parse_card_number, string.digits),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "ipv6": (_parse_ipv6, [f":{next_char}" for next_char in "0123456789abcdef:"]),
    "url_login": (_parse_url_credentials, ["://"]),
    "iban": (_parse_iban, ["iban"]),
    "ssn": (_parse_ssn, ["ssn", "social security"]),
    "account": (_parse_account_number, ["account", "acct"]),
    "secret": (
        _parse_secret,
        ["password", "passwd", "secret", "token", "api_key", "api-key", "apikey"],
    ),
    "access_key": (_parse_access_key, ["akia"]),
    "street_address": (
        _parse_street_address,
        [" street", " avenue", " road", " boulevard", " lane"],
    ),
}
KINDS = tuple(_PARSERS_BY_KIND)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (parser, anchors) in _PARSERS_BY_KIND.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, parser, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Return the PII spans sorted by kind, then start. ``text`` must have A to Z lower-cased.

    Spans of the same kind are leftmost, non-overlapping matches; different kinds may overlap. A
    candidate that fails validation is discarded entirely, and none of its substrings are retried.
    """
    spans, consumed_until = [], defaultdict(int)
    for last_index, (kind, parser, length) in _build_automaton().iter(text):
        start = last_index + 1 - length
        floor = consumed_until[kind]
        if start >= floor and (result := parser(text, start, last_index + 1, floor)):
            consumed_until[kind] = result.end
            if result.is_valid:
                spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
