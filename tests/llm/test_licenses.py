"""Tests for license detection, including edited texts and closely related licenses."""

import re

import pyarrow as pa
import pytest

from factorloom.llm.license_templates import TEMPLATES
from factorloom.llm.licenses import (
    LicenseScanner,
    document_licenses,
    find_licenses,
    select_governing_license,
)
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)

SCANNER = LicenseScanner()
MIT = TEMPLATES[0].text
# Stop words around a license notice must not be included in the matched span.
FILLER = f"the {make_text(1, 20)} of the {make_text(2, 20)} and the"


def scan(text):
    return SCANNER(pa.array([text]))[0]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_every_template_matches_its_license(template):
    text = f"{FILLER} {template.text} {FILLER}"
    (finding,) = scan(text)
    assert (finding.license, finding.coverage) == (template.license, 1)
    assert text[finding.start : finding.end] == re.sub(
        r"\A\W+|\W+\Z", "", template.text
    )


def test_minor_edits_reduce_coverage_and_major_edits_prevent_a_match():
    commented_text = replace_words(MIT, 20, 50, 90).upper().replace(", ", ",\n * also ")
    (finding,) = scan(commented_text)
    assert finding.license == "MIT" and 0.95 < finding.coverage < 1
    assert scan(replace_words(MIT, *range(0, 200, 4))) == []
    assert scan(" ".join(MIT.split()[::-1])) == []


@pytest.mark.parametrize(
    "text",
    [
        "She drove under the bridge to MIT without a license.",
        "All rights were reserved for guests.",
    ],
)
def test_no_false_positives(text):
    assert scan(text) == []


CREATIVE_COMMONS_TEMPLATE = (
    "under a Creative Commons Attribution-{} 4.0 International License"
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (CREATIVE_COMMONS_TEMPLATE.format("Non-Commercial"), "CC-BY-NC-4.0"),
        (CREATIVE_COMMONS_TEMPLATE.format("NoDerivs"), "CC-BY-ND-4.0"),
        (CREATIVE_COMMONS_TEMPLATE.format("Share Alike"), "CC-BY-SA-4.0"),
        (CREATIVE_COMMONS_TEMPLATE.format("Educators"), "Unknown"),
        (
            "under the Creative Commons Attribution-NonCommercial-Share Alike 3.0",
            "CC-BY-NC-SA-3.0",
        ),
        ("under the GNU Lesser General Public License, version 2", "LGPL-2.0"),
        ("under the terms of the GNU Affero General Public Licence v3", "AGPL-3.0"),
        ("Licensed under GPLv3.", "GPL-3.0"),
        ("Licensed under the Apache License, Version 1.1.", "Unknown"),
        ("under the GNU General Public License, version 7", "Unknown"),
        (
            MIT.replace("to any person", "for non-commercial use only, to any person"),
            "Unknown",
        ),
    ],
)
def test_variants_are_not_misclassified_as_more_permissive_licenses(text, expected):
    assert [finding.license for finding in scan(f"{FILLER} {text} {FILLER}")] == [
        expected
    ]


def test_detects_full_license_in_a_comment_without_its_appendix():
    body = max((t.text for t in TEMPLATES if t.license == "LGPL-2.1"), key=len)
    (finding,) = scan(body.partition("END OF TERMS")[0].replace("\n", "\n# "))
    assert finding.license == "LGPL-2.1" and 0.9 < finding.coverage < 0.95


def test_detects_each_repeated_notice():
    assert len(scan("All rights reserved. " * 5)) == 5
    assert len(scan(f"{MIT}\n{MIT}")) == 2


def test_selects_governing_license_for_edge_case_rows(spark):
    expected_by_text = {
        None: None,
        "": None,
        f"{make_text(3, 200_000)} All rights reserved.": "All-Rights-Reserved",
        f"All rights reserved. {MIT}": "MIT",
        f"{MIT} Pictures are under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in [*expected_by_text] * 2]),
        "license",
        "it",
    )
    actual = docs.select(
        select_governing_license(find_licenses("text"))["license"]
    ).collect()
    assert [row[0] for row in actual] == [*expected_by_text.values()] * 2
    assert make_documents(spark, []).select(find_licenses("text")).collect() == []


def test_sample_documents_match_keyword_search(spark):
    license_by_keyword = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "general public license": "GPL-3.0",
        "cc by-nc": "CC-BY-NC-4.0",
        "all rights reserved": "All-Rights-Reserved",
    }
    docs = spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    rows = document_licenses(spark, get_sample_dir()).join(docs, "doc_id").collect()
    assert any(row.license for row in rows)
    for row in rows:
        assert row.license == next(
            (
                license_by_keyword[kw]
                for kw in license_by_keyword
                if kw in row.text.lower()
            ),
            None,
        )
