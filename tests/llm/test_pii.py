"""Tests for PII redaction, and for detection against full-text reference regexes.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import pii
from factorloom.llm.pii import personal_data_spans
from tests.llm.corpus import (
    make_documents,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)

SCANNER = pii.PiiScanner()


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@@..+- ()aZ_0179é😀٣\n",
    "255",
    "256",
    "1.2",
    ".3.4",
    "4111 1111",
    "+1 ",
    "b.co",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111111111111111"]), max_size=30).map(
        "".join
    )
)
def test_scanner_matches_reference_regexes(text):
    assert [
        s for s in SCANNER.spans(text) if s.kind in pii.PATTERN_KINDS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    "text, masked",
    [
        ("Write to Jo.Doe+x@mail.example.org.", "Write to [EMAIL]."),
        ("jo [at] example [dot] org wrote", "[SPELLED_EMAIL] wrote"),
        ("from 192.0.2.17, or 2001:DB8::8a2e:7334.", "from [IP], or [IPV6]."),
        ("😀 4111-1111-1111-1111 é +1 (202) 555-0143", "😀 [CARD] é [PHONE]"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 is mine", "IBAN: [IBAN] is mine"),
        (
            "Account no. 0012-345678, SSN 123-45-6789",
            "Account no. [ACCOUNT], SSN [SSN]",
        ),
        ("Tel. (020) 7946 0958", "Tel. [LOCAL_PHONE]"),
        ("ftp://jo:hunter2@host/file", "ftp://[LOGIN]@host/file"),
        ("ftp://jo:hunter2@example.org/file", "ftp://[LOGIN]/file"),
        ('API_KEY = "0f3a9c71be55d2e4"', 'API_KEY = "[SECRET]"'),
        ("She lives at 12 North Maple Street.", "She lives at [STREET]."),
    ],
)
def test_masking(text, masked):
    assert SCANNER.redact(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3, 300.1.1.1 and jo@localhost",
        "4111 1111 1111 1112, +1 555 01",
        "IBAN GB00 WEST 1234 5698 7654 32, SSN 000-12-3456",
        "at 12:30:45 the hotel 12345678 took std::abc into account 3 times",
        "token = next_token, 5 miles on the road",
        "9" * 50_000 + ".1.1.1 " + "a@" * 50_000 + ":" * 50_000 + " +1" * 50_000,
    ],
    ids=range(6),
)
def test_no_false_positives(text):
    assert SCANNER.spans(text) == []


def test_edge_case_rows(spark):
    long_text = make_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} a@b.c"),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "kind", "start")
    result_df = docs.select(
        pii.format_spans(pii.find_spans("text")), pii.redact("text")
    )
    assert result_df.collect() == [
        ("", None),
        ("", ""),
        (f"email:{len(long_text) + 1}:{len(long_text) + 6}", f"{long_text} [EMAIL]"),
        *[("email:0:5", "[EMAIL]")] * 2,
    ]
    assert make_documents(spark, []).select(pii.find_spans("text")).collect() == []


def test_sample_documents_match_reference_regexes(spark):
    docs = spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    rows = personal_data_spans(spark, get_sample_dir()).collect()
    assert len(rows) == len(texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_spans_by_regex(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == "".join(spans).count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert set(spans) <= set(row.spans.split(","))
