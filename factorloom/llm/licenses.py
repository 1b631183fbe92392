"""Detect license texts and notices by aligning them with templates using patience diff.

Word trigrams shared with a template act as seeds that locate candidate windows. Aligning within a
window, rather than against the whole text, keeps template words unique regardless of text length.

Related licenses can differ by only a word or two, so each alignment is checked for both template
coverage and inserted words. Ambiguous matches are reported as an unknown license, never as a more
permissive one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.license_templates import (
    CATEGORIES,
    STOP_WORDS,
    PROPRIETARY,
    RESTRICTION_WORDS,
    SPELLING_VARIANTS,
    TEMPLATES,
    UNKNOWN,
    UNKNOWN_LICENSE,
    Template,
)
from factorloom.llm.tasks import cache_per_worker, to_strings, make_text_udf
from factorloom.llm.words import HashSet, TokenOffsets, TokenizedTexts, hash_windows
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

Match = tuple[int, int]

_SEED_WORDS = 3
_STATEMENT_WORDS = 20
_WORDS_PER_SEED = 10
_FINDINGS_SCHEMA = """array<struct<
    license: string, category: string, coverage: double, words: int, start: bigint, end: bigint>>"""


def patience_matches(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Align two sequences with patience diff and return matching index pairs in ascending order.

    Items that occur exactly once in each sequence are candidate anchors, and their longest common
    subsequence is kept. In each remaining gap, equal items adjacent to an anchor are matched
    directly, then the process repeats, since more items are unique within the smaller range.
    """
    matches: list[Match] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a_low, a_high, b_low, b_high = gaps.pop()
        while 0 < a_low < a_high and b_low < b_high and a[a_low] == b[b_low]:
            matches.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while (
            a_low < a_high < len(a)
            and b_low < b_high
            and a[a_high - 1] == b[b_high - 1]
        ):
            a_high, b_high = a_high - 1, b_high - 1
            matches.append((a_high, b_high))
        unique_a, unique_b = _unique_positions(a, a_low, a_high), _unique_positions(
            b, b_low, b_high
        )
        if anchors := _longest_increasing_subsequence(
            [(i, unique_b[x]) for x, i in unique_a.items() if x in unique_b]
        ):
            matches += anchors
            bounds = [(a_low - 1, b_low - 1), *anchors, (a_high, b_high)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in pairwise(bounds)
            ]
    return sorted(matches)


def _unique_positions(
    items: Sequence[Hashable], low: int, high: int
) -> dict[Hashable, int]:
    counts = Counter(items[low:high])
    return {items[i]: i for i in range(low, high) if counts[items[i]] == 1}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second elements, using patience sorting.

    ``tails[i]`` holds the smallest value that ends an increasing subsequence of length ``i + 1``.
    """
    tails: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(tails, pair[1])
        tails[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


class Finding(NamedTuple):
    """A detected license with its template coverage, matched word count and span in the text."""

    license: str
    category: str
    coverage: float
    words: int
    start: int
    end: int


class LicenseScanner:
    """Detects licenses in a batch of texts."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, min_coverage: float = 0.8
    ) -> None:
        self._templates = templates
        self._min_coverage = min_coverage
        template_tokens = TokenizedTexts([template.text for template in templates])
        required_tokens = TokenizedTexts([template.required for template in templates])
        self._required = [
            set(required_tokens.of(i).tolist()) for i in range(len(templates))
        ]
        self._fillers, self._restrictions = (
            set(_hash_words(text)) for text in (STOP_WORDS, RESTRICTION_WORDS)
        )
        self._spellings = [
            _hash_words(f"{variant} {canonical}")
            for variant, canonical in SPELLING_VARIANTS.items()
        ]
        self._uses: dict[int, list[Match]] = defaultdict(list)
        self._respell(template_tokens)
        self._words = [template_tokens.of(i).tolist() for i in range(len(templates))]
        for template_idx in range(len(templates)):
            for offset, seed in enumerate(
                hash_windows(template_tokens.of(template_idx), _SEED_WORDS).tolist()
            ):
                self._uses[seed].append((template_idx, offset))
        self._seeds = HashSet(np.array(list(self._uses), np.uint64))

    def __call__(self, texts: pa.Array) -> list[list[Finding]]:
        tokenized = TokenizedTexts(to_strings(texts))
        self._respell(tokenized)
        seeds = hash_windows(tokenized.hashes, _SEED_WORDS)
        hits = self._seeds.positions_in(seeds)
        hit_rows = tokenized.bounds.searchsorted(hits, "right") - 1
        findings: list[list[Finding]] = [[] for _ in tokenized.texts]
        for row in np.unique(hit_rows).tolist():
            row_hits = hits[hit_rows == row]
            starts: dict[int, list[int]] = defaultdict(list)
            for position, seed in zip(
                (row_hits - tokenized.bounds[row]).tolist(), seeds[row_hits].tolist()
            ):
                for template_idx, offset in self._uses[seed]:
                    starts[template_idx].append(position - offset)
            tokens = tokenized.of(row)
            candidates = [
                x
                for template_idx in starts
                for x in self._align(template_idx, tokens, starts[template_idx])
            ]
            findings[row] = _resolve_findings(
                candidates, tokenized.texts[row], len(tokens)
            )
        return findings

    def _respell(self, tokenized: TokenizedTexts) -> None:
        for variant, canonical in self._spellings:
            tokenized.hashes[tokenized.hashes == variant] = canonical

    def _align(
        self, template_idx: int, tokens: np.ndarray, starts: list[int]
    ) -> Iterator[Finding]:
        """Align a template at each candidate start position supported by enough seeds."""
        template_tokens = self._words[template_idx]
        margin = len(template_tokens) // 4 + 3
        min_seeds = len(template_tokens) // _WORDS_PER_SEED
        if len(starts) < min_seeds:
            return
        starts, last_start = sorted(starts), -np.inf
        for start in starts:
            n_seeds = bisect_right(starts, start + margin // 2) - bisect_left(
                starts, start
            )
            if start - last_start < margin // 2 or n_seeds < min_seeds:
                continue
            last_start = start
            # A short notice repeated within the margin has no unique words, so retry unpadded.
            for padding in margin, 0:
                low = max(start - padding, 0)
                window = tokens[low : start + len(template_tokens) + padding].tolist()
                matches = _trim_outlier_matches(
                    patience_matches(template_tokens, window)
                )
                if finding := self._judge(template_idx, window, matches):
                    yield finding._replace(
                        start=low + finding.start, end=low + finding.end
                    )
                    break

    def _judge(
        self, template_idx: int, tokens: list[int], matches: list[Match]
    ) -> Finding | None:
        """Classify an alignment by its missing and inserted words, or return None to reject it."""
        template = self._templates[template_idx]
        template_tokens = self._words[template_idx]
        if not matches or len(matches) < self._min_coverage * len(template_tokens):
            return None
        template_positions, text_positions = map(set, zip(*matches))
        start, end = matches[0][1], matches[-1][1] + 1
        missing = {
            token
            for i, token in enumerate(template_tokens)
            if i not in template_positions
        }
        inserted = {tokens[j] for j in range(start, end) if j not in text_positions}
        if len(template_tokens) <= _STATEMENT_WORDS:
            is_match = missing | inserted <= self._fillers
        else:
            is_match = len(matches) >= self._min_coverage * (end - start)
        if not is_match or not self._required[template_idx] <= {
            template_tokens[i] for i in template_positions
        }:
            return None
        label = (
            (UNKNOWN_LICENSE, UNKNOWN)
            if inserted & self._restrictions - missing
            else template[:2]
        )
        return Finding(
            *label, len(matches) / len(template_tokens), len(matches), start, end
        )


def _hash_words(text: str) -> list[int]:
    return TokenizedTexts([text]).hashes.tolist()


def _trim_outlier_matches(matches: list[Match]) -> list[Match]:
    """Drop leading and trailing matches whose gap penalty outweighs their match score."""
    if not matches:
        return matches
    scores = 4 * np.arange(len(matches)) - [position for _, position in matches]
    last = len(matches) - 1 - (scores - np.minimum.accumulate(scores))[::-1].argmax()
    return matches[scores[: last + 1].argmin() : last + 1]


def _resolve_findings(
    candidates: list[Finding], text: str, n_words: int
) -> list[Finding]:
    """Resolve overlapping findings by score and convert word positions to code point offsets."""
    if not candidates:
        return []
    covered = np.zeros(n_words, bool)
    selected = []
    offsets = TokenOffsets([text])
    for finding in sorted(
        candidates, key=lambda x: (-x.words * x.coverage, x.license, x.start)
    ):
        if covered[finding.start : finding.end].mean() < 0.5:
            covered[finding.start : finding.end] = True
            start = offsets.starts[finding.start] - offsets.origins[0]
            end = offsets.ends[finding.end - 1] - offsets.origins[0]
            selected.append(finding._replace(start=start, end=end))
    return sorted(selected, key=lambda finding: finding.start)


def find_licenses(
    text: str | Column,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> Column:
    """Return an array of all license findings in text order; empty for null or empty text.

    A finding must match at least ``min_coverage`` of a template's words in order, ignoring case and
    punctuation, and those words must make up at least ``min_coverage`` of the matched span.
    One-line statements may differ only in stop words. A license with an inserted restriction, or
    a version with no template, is reported as ``Unknown``. Overlaps are resolved by matched word
    count weighted by coverage, with ties broken by license name.

    Templates must have at least three words. Each row's result depends only on its full text, of
    any length, so duplicate rows, extra columns and empty DataFrames need no special handling.
    """
    get_scanner = cache_per_worker(
        SparkSession.active(), lambda: LicenseScanner(templates, min_coverage)
    )
    return make_text_udf(lambda texts: get_scanner()(texts), _FINDINGS_SCHEMA)(text)


def select_governing_license(findings: str | Column) -> Column:
    """Return the most restrictive finding, or null if there are none.

    Any license grant takes precedence over an "All rights reserved" notice.
    """

    def build_sort_key(finding: Column) -> Column:
        strictness = F.array_position(F.lit(list(CATEGORIES)), finding.category)
        is_granted = finding.category != PROPRIETARY
        return F.struct(is_granted, strictness, finding.words, finding.alias("it"))

    return F.array_max(F.transform(findings, build_sort_key))["it"]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing license, if any, and the names of all detected licenses."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    findings_df = docs_df.select("doc_id", find_licenses("text").alias("found"))
    license_names = F.array_join(F.array_sort(F.array_distinct("found.license")), ",")
    return findings_df.withColumn(
        "governing", select_governing_license("found")
    ).select("doc_id", "governing.*", license_names.alias("licenses"))
