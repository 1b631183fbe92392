"""Test tokenization, sequence alignment and sketches against reference definitions."""

import re
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import edit_similarity, words
from factorloom.llm.edit_similarity import (
    banded_distance,
    merge_clusters,
    hash_with_occurrences,
)
from factorloom.llm.licenses import patience_matches
from factorloom.llm.near_duplicates import OrderMinHash
from factorloom.llm.words import HashSet, TokenizedTexts
from tests.llm.brute_force import components, edit_distance, is_similar
from tests.llm.corpus import make_text

symbol_lists = st.lists(st.integers(0, 3), max_size=14)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@thorough_settings
@given(st.lists(st.text("abAßS1 ,.\n", max_size=12), min_size=1, max_size=4))
def test_word_hashes_match_iff_casefolded_words_match(texts):
    tokenized = TokenizedTexts(texts)
    expected = [re.findall(r"[a-z]+|\d+", text.casefold()) for text in texts]
    assert np.diff(tokenized.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), tokenized.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(tokenized.hashes.tolist()))


def test_case_folding_preserves_word_count():
    chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    tokenized = TokenizedTexts([f"{char} a{char}b" for char in chars])
    assert (
        tokenized.layout.starts.searchsorted(tokenized.layout.origins).tolist()
        == tokenized.bounds.tolist()
    )


def test_chunked_hashing_matches_unchunked_hashing(monkeypatch):
    texts = ["one two three " * 40, "", "x" * 500 + " two"]
    expected = TokenizedTexts(texts).hashes
    monkeypatch.setattr(words, "_STRETCH", 16)
    assert TokenizedTexts(texts).hashes.tolist() == expected.tolist()


def test_layout_offsets_refer_to_original_text():
    text = "Straße 12b, 漢字!"
    layout = TokenizedTexts([text]).layout
    spans = zip(layout.starts - layout.origins[0], layout.ends - layout.origins[0])
    assert [text[start:end] for start, end in spans] == [
        "Straße",
        "12",
        "b",
        "漢",
        "字",
    ]


def test_hash_set_finds_only_its_members():
    members = HashSet(TokenizedTexts(["red green"]).hashes)
    assert members.positions_in(
        TokenizedTexts(["green or RED or blue"]).hashes
    ).tolist() == [0, 2]


@thorough_settings
@given(symbol_lists, symbol_lists, st.integers(0, 15))
def test_banded_distance_matches_full_edit_distance(a, b, limit):
    distance = edit_distance(a, b)
    actual = banded_distance(np.array(a), np.array(b), limit)
    assert actual == (distance if distance <= limit else None)


@thorough_settings
@given(symbol_lists, symbol_lists, st.integers(0, 15), st.integers(1, 3))
def test_sliding_band_matches_full_edit_distance(a, b, limit, strip_size):
    a, b = np.array([*a, *b, *a]), np.array([*b, *a, *a])
    distance = edit_distance(a, b)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_similarity, "_STRIP_WORDS", strip_size)
        assert banded_distance(a, b, limit) == (distance if distance <= limit else None)


@thorough_settings
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=5, max_size=11), min_size=1, max_size=25
    )
)
def test_merge_clusters_matches_all_pairs_comparison(texts):
    ids = range(len(texts))
    initial_labels = [i - (i % 7 == 1) for i in ids]
    edges = [(i, j) for i, j in combinations(ids, 2) if is_similar(texts[i], texts[j])]
    actual = merge_clusters(
        [np.array(text) for text in texts], np.array(initial_labels), 0.8
    )
    assert dict(enumerate(actual)) == components(
        ids, [*edges, *enumerate(initial_labels)]
    )


@pytest.fixture
def aligned(monkeypatch):
    calls = []

    def record_call(*args):
        calls.append(args)
        return banded_distance(*args)

    monkeypatch.setattr(edit_similarity, "banded_distance", record_call)
    return calls


def test_skips_alignment_for_texts_sharing_only_boilerplate(aligned):
    tokenized = TokenizedTexts(
        [f"{make_text(2, 60)} {make_text(i, 25)}" for i in range(9, 1_009)]
    )
    labels = merge_clusters(
        [tokenized.of(i) for i in range(1_000)], np.arange(1_000), 0.8
    )
    assert len(set(labels)) == 1_000 and not aligned


@pytest.mark.parametrize("changed", [4, 10, 11, 12, 13, 25])
def test_alignment_count_is_linear_in_group_size(aligned, changed):
    rng = np.random.default_rng(changed)
    for size in (200, 800):
        texts = np.tile(np.arange(104), (size, 1))
        for text in texts:
            text[rng.permutation(104)[:changed]] = rng.integers(200, 1 << 30, changed)
        aligned.clear()
        merge_clusters(texts, np.arange(size), 0.8)
        assert len(aligned) < size


def test_banded_distance_of_long_sequences():
    a = np.arange(1_000_000)
    b = np.insert(np.delete(a, [5, 70_000]), [400_000, 999_000], -1)
    assert banded_distance(a, b, 200_000) == 4


@thorough_settings
@given(symbol_lists, symbol_lists)
def test_patience_matches_are_a_common_subsequence(a, b):
    matches = patience_matches(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))


def reference_patience_alignments(a, b, rows, columns):
    """Return all alignments allowed by the recursive definition, which does not break anchor ties."""
    if not rows or not columns:
        return [[]]
    if rows[0] > 0 and a[rows[0]] == b[columns[0]]:
        subalignments = reference_patience_alignments(a, b, rows[1:], columns[1:])
        return [[(rows[0], columns[0]), *rest] for rest in subalignments]
    if rows[-1] < len(a) - 1 and a[rows[-1]] == b[columns[-1]]:
        subalignments = reference_patience_alignments(a, b, rows[:-1], columns[:-1])
        return [[*rest, (rows[-1], columns[-1])] for rest in subalignments]
    matches = [(i, j) for i in rows for j in columns if a[i] == b[j]]
    anchors = [(i, j) for i, j in matches if sum(a[k] == a[i] for k, _ in matches) == 1]
    chains = [
        chain
        for size in range(len(anchors) + 1)
        for chain in combinations(anchors, size)
        if all(x[1] < y[1] for x, y in pairwise(chain))
    ]
    alignments = []
    for chain in (chain for chain in chains if len(chain) == len(chains[-1])):
        bounds = pairwise(
            [(rows[0] - 1, columns[0] - 1), *chain, (rows[-1] + 1, columns[-1] + 1)]
        )
        gaps = [
            (range(i + 1, k), range(j + 1, m)) for (i, j), (k, m) in bounds if chain
        ]
        gap_alignments = product(
            *(reference_patience_alignments(a, b, *gap) for gap in gaps)
        )
        alignments += [
            sorted(sum(gap_matches, list(chain))) for gap_matches in gap_alignments
        ]
    return alignments


@thorough_settings
@given(*[st.lists(st.integers(0, 6), max_size=12)] * 2)
def test_patience_matches_follow_the_recursive_definition(a, b):
    assert patience_matches(a, b) in reference_patience_alignments(
        a, b, range(len(a)), range(len(b))
    )


def test_patience_keeps_longest_anchor_chain_and_aligns_gaps():
    a = "moved A x the y B the C".split()
    b = "A z the w B the C moved".split()
    assert [a[i] for i, _ in patience_matches(a, b)] == ["A", "the", "B", "the", "C"]


def test_repeated_shingles_get_distinct_hashes():
    hashes = hash_with_occurrences(np.array([700, 900, 700, 700], np.uint64))
    assert len(set(hashes.tolist())) == 4
    assert (
        hash_with_occurrences(np.array([700, 700], np.uint64)).tolist()
        == hashes[[0, 2]].tolist()
    )


def collision_rate(a, b, hasher=OrderMinHash(sketches=1000, sampled=3)):
    tokens = np.concatenate([a, b]).astype(np.uint32)
    _, keys = hasher.sketch(tokens, np.array([0, len(a), len(tokens)]))
    return (keys[0] == keys[1]).mean()


def test_sketch_collision_rate_matches_theoretical_rate():
    text = np.arange(904)
    assert collision_rate(text, text) == 1
    assert abs(collision_rate(text, text + 100) - 0.8**3) < 0.06


def test_sketches_are_sensitive_to_order_and_repetition():
    text = np.arange(2000)
    # Three samples keep their order only if they come from the same half.
    assert abs(collision_rate(text, np.roll(text, 1000)) - 0.25) < 0.06
    assert collision_rate(text[:100], np.tile(text[:100], 5)) < 0.05


@pytest.mark.parametrize(("changed", "recall"), [(100, 0.88), (70, 0.99), (50, 1)])
def test_candidate_pair_recall_with_scattered_edits(changed, recall):
    rng = np.random.default_rng(0)
    candidate_flags = []
    for _ in range(400):
        text = rng.integers(0, 1 << 30, 500)
        variant = text + (rng.permutation(500) < changed)
        candidate_flags.append(collision_rate(text, variant, OrderMinHash()) > 0)
    assert np.mean(candidate_flags) >= recall
