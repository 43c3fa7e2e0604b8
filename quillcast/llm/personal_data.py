"""Personal data (PII) detection by anchor expansion.

A single Aho-Corasick pass finds all anchors that may indicate personal data: at-signs, digits, URL schemes and keywords
such as "iban". Each anchor triggers small parsers that expand it to the boundaries of a value and validate that value.
No parser backtracks into its previous match, and text without anchors is scanned only once.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quillcast.llm.spans import mask_spans
from quillcast.llm.tables import sanitised_text
from quillcast.llm.tasks import make_text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "spelt_email",
    "ipv6",
    "login",
    "profile",
    "cued_phone",
    "iban",
    "ssn",
    "account",
    "address",
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_AND_COLON = frozenset(string.hexdigits + ":")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match, sorted by start, then kind.

    Spans of the same kind never overlap; spans of different kinds may. Null and empty texts have no spans. Rows are
    processed independently, without a shuffle: duplicate rows are preserved, empty input returns no rows, and other
    columns pass through unchanged, including nulls. An existing ``spans`` column is replaced.
    """
    return documents.withColumn("spans", _detect_spans())


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace the spans from ``find_personal_data`` with masks such as ``[EMAIL]``, keeping all rows and columns."""
    return mask_spans(documents, _detect_spans())


def _detect_spans() -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(Scanner().spans, texts.to_pylist(), pc.ascii_lower(texts).to_pylist()),
            _SPANS_TYPE,
        )

    return make_text_udf(scan, "array<struct<kind: string, start: int, end: int>>")(
        sanitised_text()
    )


class ParseResult(NamedTuple):
    """The span consumed by a parser, and whether its value passed validation."""

    start: int
    end: int
    valid: bool = True


# A parser takes the text, the anchor's start and end offsets, and the lowest offset it may read.
Parser = Callable[[str, int, int, int], ParseResult | None]


def _find_run_start(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _make_email_parser(domain_pattern: str) -> Parser:
    """Build a parser that matches a local part before the anchor and a domain after it."""
    match_domain = re.compile(domain_pattern, re.ASCII).match

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        local_part_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARS)
        match = match_domain(text, end) if local_part_start < start else None
        return match and ParseResult(local_part_start, match.end())

    return parse


def _make_anchored_parser(
    pattern: str,
    validator: Callable[[str], bool],
    prefix_chars: frozenset[str] = frozenset(),
) -> Parser:
    """Build a parser that matches from the anchor, or from the start of the run of ``prefix_chars`` before it."""
    match_value = re.compile(pattern, re.ASCII).match

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = match_value(text, _find_run_start(text, start, floor, prefix_chars))
        return match and ParseResult(*match.span(), validator(match[0]))

    return parse


def _make_keyword_parser(
    pattern: str, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that captures group 1 of ``pattern``, matched directly after an anchor that starts a word."""
    match_value = re.compile(pattern, re.ASCII).match

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = None if start and text[start - 1].isalnum() else match_value(text, end)
        return match and ParseResult(*match.span(1), validator(match[1]))

    return parse


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Match a house number and up to three capitalised names before a suffix such as "Street"."""
    if text[end : end + 1].isalnum():
        return None
    match = _ADDRESS_PREFIX_PATTERN.search(text, max(floor, start - 80), start)
    return match and ParseResult(match.start(), end)


def _is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    number = "".join(map(str, _extract_digits(value)))
    return (
        "000" < number[:3] < "900"
        and number[:3] != "666"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,3}\Z"
)
_LABEL_SUFFIX_PATTERN = r"(?i:[ _](?:number|no\.?|nr\.?|id))?[ :=#\"']{1,4}(?:is )?"
_PAIRS_OF_DIGITS = tuple(
    map("".join, product(string.digits, ("", " ", "-"), string.digits))
)
_STREET_SUFFIXES = (
    " street",
    " avenue",
    " road",
    " boulevard",
    " lane",
    " drive",
    " court",
    " square",
)

# Maps each PII kind to its lowercase anchors and its parser.
_RULES: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _make_email_parser(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")),
    "ip": (
        tuple(f"{digit}." for digit in string.digits),
        _make_anchored_parser(r"\d++(?:\.\d++){3}", _is_ipv4, _DIGITS),
    ),
    "card": (_PAIRS_OF_DIGITS, _make_anchored_parser(r"\d(?:[ -]?\d)++", _is_card)),
    "phone": (
        ("+",),
        _make_anchored_parser(r"\+\d[ ().\d-]+\d", _make_digit_count_validator(9, 15)),
    ),
    "spelt_email": (
        ("[at]", "(at)", " [at] ", " (at) "),
        _make_email_parser(r"(?i)[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"),
    ),
    "ipv6": (
        (":",),
        _make_anchored_parser(r"[0-9A-Fa-f:]++", _is_ipv6, _HEX_AND_COLON),
    ),
    "login": (
        ("http://", "https://", "ftp://", "sftp://", "ssh://", "sip:", "xmpp:"),
        _make_keyword_parser(r"([\w.~%+-]{1,64}(?::[^\s/@]{1,128})?)@[A-Za-z0-9]"),
    ),
    "profile": (
        ("http://", "https://"),
        _make_keyword_parser(
            r"[\w.-]{1,253}/(?:[@~]|(?:u|users?|profile)/)([\w.-]{0,63}\w)"
        ),
    ),
    "cued_phone": (
        ("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN + r"(\(?\d[ ().\d-]{5,22}\d)(?!\d)",
            _make_digit_count_validator(7, 15),
        ),
    ),
    "iban": (
        ("iban",),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN
            + r"([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
            _is_iban,
        ),
    ),
    "ssn": (
        ("ssn", "social security"),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN + r"(\d{3}[ -]?\d\d[ -]?\d{4})\b", _is_ssn
        ),
    ),
    "account": (
        ("account", "acct", "passport", "customer"),
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN + r"([A-Z]{0,3}\d[\d-]{4,24}\d)\b",
            _make_digit_count_validator(6, 20),
        ),
    ),
    "address": (_STREET_SUFFIXES, _parse_street_address),
}


class Scanner:
    """PII scanner backed by an Aho-Corasick automaton over the anchors of all kinds."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(KINDS):
            anchors, parse = _RULES[kind]
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind_index, parse))
        self._anchors = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parsers))
        self._anchors.make_automaton()

    def spans(self, text: str, lowercase_text: str) -> list[tuple[str, int, int]]:
        """Return the PII spans in ``text``. Anchors are matched in ``lowercase_text``, its ASCII-lowercased copy."""
        floors, matches = [0] * len(KINDS), []
        for last_index, (length, parsers) in self._anchors.iter(lowercase_text):
            start = last_index + 1 - length
            for kind_index, parse in parsers:
                if start >= floors[kind_index] and (
                    result := parse(text, start, last_index + 1, floors[kind_index])
                ):
                    floors[kind_index] = result.end
                    if result.valid:
                        matches.append((result.start, kind_index, result.end))
        return [
            (KINDS[kind_index], start, end)
            for start, kind_index, end in sorted(matches)
        ]
