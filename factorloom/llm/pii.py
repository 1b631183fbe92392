"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords such as
"IBAN". A small parser for each kind of PII then expands the anchor to the surrounding identifier
and validates it. Text without anchors is not scanned again.

``email``, ``ip``, ``card`` and ``phone`` are recognized by pattern alone. Within each kind,
candidates are matched leftmost first and do not overlap, and a candidate that fails validation is
not searched for a shorter match. Spans of different kinds may overlap.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.tasks import to_strings, make_text_udf
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

PATTERN_KINDS = ("email", "ip", "card", "phone")

# A parser takes the text, the anchor's start and end (low, high), and the end of its previous
# candidate (floor). It returns (start, end, is_valid), or None if there is no candidate.
Candidate = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Candidate]

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_IPV6_CHARS = frozenset("0123456789abcdef:")
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# Patterns for the text around an anchor. Parsers receive lowercased text.
_DOMAIN_PATTERN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IPV4_TAIL_PATTERN = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++")
_CARD_TAIL_PATTERN = re.compile(r"(?:[ -]?[0-9])++")
_PHONE_TAIL_PATTERN = re.compile(r"[ ().0-9-]+[0-9]")
_IPV6_TAIL_PATTERN = re.compile(r"[0-9a-f:]*+(?:\.[0-9]++)*+")
_CREDENTIALS_PATTERN = re.compile(r"[^\s:/@]++:[^\s/@]++(?=@)")
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[a-z]? (?:(?!(?:the|a|of|on|to|in) )[a-z]+\.? ){1,3}\Z"
)
_LABEL_SUFFIX_PATTERN = r"(?![a-z])(?: ?(?:number|no\.?|nr\.?|#))?(?: is)?[ :=\"']{0,5}"
_ASSIGNMENT_PATTERN = r"[\"']? {0,3}[:=] {0,3}[\"']?"


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _scan_backward(
    text: str, position: int, floor: int, allowed: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _parse_email(text: str, low: int, high: int, floor: int) -> Candidate:
    start = _scan_backward(text, low, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN_PATTERN.match(text, high)
    return (start, domain.end(), True) if domain and start < low else None


def _parse_obfuscated_email(text: str, low: int, high: int, floor: int) -> Candidate:
    low -= text.endswith(" ", 0, low)
    start = _scan_backward(text, low, floor, _EMAIL_LOCAL_CHARS)
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(text, high)
    return (start, domain.end(), True) if domain and start < low else None


def _parse_ipv4(text: str, low: int, high: int, floor: int) -> Candidate:
    if not (tail := _IPV4_TAIL_PATTERN.match(text, high)):
        return None
    start = _scan_backward(text, low, floor, _DIGITS)
    octets = [octet.lstrip("0") for octet in text[start : tail.end()].split(".")]
    return (
        start,
        tail.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, low: int, high: int, floor: int) -> Candidate:
    start = _scan_backward(text, low, floor, _IPV6_CHARS)
    end = _IPV6_TAIL_PATTERN.match(text, high).end()
    groups = [group for group in text[start:end].split(":") if group]
    if (
        len(groups) < 3
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_card(text: str, low: int, high: int, floor: int) -> Candidate:
    if not (tail := _CARD_TAIL_PATTERN.match(text, high)):
        return None
    digits = _extract_digits(text[low : tail.end()])
    luhn_sum = sum(digits[::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return low, tail.end(), 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, low: int, high: int, floor: int) -> Candidate:
    tail = _PHONE_TAIL_PATTERN.match(text, high)
    return tail and (
        low,
        tail.end(),
        10 <= len(_extract_digits(text[low : tail.end()])) <= 15,
    )


def _parse_credentials(text: str, low: int, high: int, floor: int) -> Candidate:
    credentials = _CREDENTIALS_PATTERN.match(text, high)
    return credentials and (high, credentials.end(), True)


def _parse_street_address(text: str, low: int, high: int, floor: int) -> Candidate:
    prefix = _STREET_PREFIX_PATTERN.search(text, max(floor, low - 80), low)
    return prefix and (prefix.start(), high, not text[high : high + 1].isalpha())


def _make_keyword_parser(
    separator: str, value: str, validate: Callable[[str], bool]
) -> Parser:
    """Build a parser for a value that follows a keyword."""
    pattern = re.compile(f"{separator}({value})")

    def parse(text: str, low: int, high: int, floor: int) -> Candidate:
        match = None if text[low - 1 : low].isalpha() else pattern.match(text, high)
        return match and (*match.span(1), validate(match[1]))

    return parse


_parse_iban_format = _make_keyword_parser(
    _LABEL_SUFFIX_PATTERN, r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}", bool
)


def _parse_iban(text: str, low: int, high: int, floor: int) -> Candidate:
    if not (candidate := _parse_iban_format(text, low, high, floor)):
        return None
    # The pattern may also match the following words, so use the checksum to find where the IBAN ends.
    start = candidate[0]
    groups = text[candidate[0] : candidate[1]].split(" ")
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return start, start + len(" ".join(groups)), True
        groups.pop()
    return None


def _is_valid_ssn(value: str) -> bool:
    ssn = value.replace("-", "").replace(" ", "")
    return (
        "000" < ssn[:3] < "900"
        and ssn[:3] != "666"
        and ssn[3:5] != "00"
        and ssn[5:] != "0000"
    )


def _is_secret(value: str) -> bool:
    return len(set(value)) >= 6 and bool(_extract_digits(value)) and not value.isdigit()


# Anchors and parser for each kind. Spans with the same start offset are sorted in this order.
_RULES: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": ([f"{digit}." for digit in string.digits], _parse_ipv4),
    "card": (string.digits, _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "spelled_email": (["[at]", "(at)"], _parse_obfuscated_email),
    "ipv6": ([f":{char}" for char in _IPV6_CHARS], _parse_ipv6),
    "login": (["://"], _parse_credentials),
    "street": (
        ["street", "avenue", "road", "boulevard", "lane"],
        _parse_street_address,
    ),
    "iban": (["iban", "account", "konto"], _parse_iban),
    "account": (
        ["account", "acct", "konto", "routing"],
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN,
            r"[0-9](?:[ -]?[0-9])++",
            lambda value: 6 <= len(_extract_digits(value)) <= 20,
        ),
    ),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN,
            r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
            _is_valid_ssn,
        ),
    ),
    "local_phone": (
        ["tel", "tel.", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            _LABEL_SUFFIX_PATTERN,
            r"\(?[0-9][ ()./0-9-]+[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    "secret": (
        [
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _make_keyword_parser(
            _ASSIGNMENT_PATTERN, r"[a-z0-9_+/=-]{8,}+(?:\.[a-z0-9_-]++)*+", _is_secret
        ),
    ),
}
KINDS = tuple(_RULES)


class PiiScanner:
    """Reusable scanner that detects and redacts PII in text."""

    def __init__(self) -> None:
        self._anchors = ahocorasick.Automaton()
        for kind, (anchors, parser) in _RULES.items():
            for anchor in anchors:
                rules = self._anchors.get(anchor, [])
                self._anchors.add_word(anchor, [*rules, (kind, len(anchor), parser)])
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all PII spans, sorted by start offset and then in ``KINDS`` order."""
        normalized = text.encode("ascii", "replace").lower().decode()
        matches, last_end = [], dict.fromkeys(KINDS, 0)
        for end_index, rules in self._anchors.iter(normalized):
            for kind, anchor_length, parser in rules:
                low = end_index + 1 - anchor_length
                floor = last_end[kind]
                if low >= floor and (
                    candidate := parser(normalized, low, end_index + 1, floor)
                ):
                    start, last_end[kind], is_valid = candidate
                    if is_valid:
                        matches.append(Span(kind, start, last_end[kind]))
        return sorted(matches, key=lambda span: (span.start, KINDS.index(span.kind)))

    def redact(self, text: str) -> str:
        """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_spans(text: str | Column) -> Column:
    """Return the PII spans in a text as an array of ``(kind, start, end)``, empty for null input.

    The full text is scanned regardless of length. Rows are scanned independently, so duplicate rows
    get the same spans, other columns have no effect, and empty input returns no rows.
    """

    def scan(texts: pa.Array) -> list[list[Span]]:
        return list(map(PiiScanner().spans, to_strings(texts)))

    return make_text_udf(
        scan, "array<struct<kind: string, start: bigint, end: bigint>>"
    )(text)


def redact(text: str | Column) -> Column:
    """Redact PII in a text column. Null, empty and PII-free values are returned unchanged."""

    def mask(texts: pa.Array) -> list[str | None]:
        scanner = PiiScanner()
        return [text and scanner.redact(text) for text in texts.to_pylist()]

    return make_text_udf(mask, "string")(text)


def filter_spans_by_kind(spans: str | Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: str | Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans. The counts and digest cover only ``PATTERN_KINDS``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    doc_spans = docs.select("doc_id", find_spans("text").alias("found"))
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind("found", kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans_by_kind("found", *PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )
