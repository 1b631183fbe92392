"""Tests that dominance reduction preserves optimality and every token is packed exactly once."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm.packing import (
    assemble_sequences,
    pack,
    pack_documents,
    packed_sequences,
    plan_bins,
    tokenize_into_pieces,
)
from factorloom.llm.tokens import Vocabulary
from tests.llm.corpus import (
    make_documents,
    frame,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def bins_of(patterns):
    return [
        [length for length, copies in runs for _ in range(copies)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


@cache
def fewest_bins(items, capacity, room=0):
    if not items:
        return 0
    candidates = [i for i, item in enumerate(items) if item <= room]
    if not candidates:
        return 1 + fewest_bins(items[1:], capacity, capacity - items[0])
    return min(
        fewest_bins(items[:i] + items[i + 1 :], capacity, room - items[i])
        for i in candidates
    )


def best_fit_loads(items, capacity):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    return sorted(loads)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(7, 16), max_size=10)
)
def test_reduction_preserves_optimum_and_best_fit_packs_remaining_items(items):
    fixed_bins, best_fit_bins = map(bins_of, plan_bins(Counter(items), 30))
    remaining = sum(best_fit_bins, [])
    assert sorted(sum(fixed_bins, remaining)) == sorted(items) and all(
        sum(bin_items) <= 30 for bin_items in fixed_bins
    )
    assert len(fixed_bins) + fewest_bins(tuple(remaining), 30) == fewest_bins(
        tuple(sorted(items)), 30
    )
    assert sorted(map(sum, best_fit_bins)) == best_fit_loads(remaining, 30)


def test_reduction_uses_fewer_bins_than_best_fit_alone():
    items = [45, 40, 33, 28, 27, 27]
    fixed_bins, best_fit_bins = map(bins_of, plan_bins(Counter(items), 100))
    assert len(best_fit_loads(items, 100)) == 3
    assert len(fixed_bins) + len(best_fit_bins) == 2


def test_planning_scales_independently_of_item_count():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = sum(plan_bins(histogram, 512), [])
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(patterns) < 4 * 512
        and sum(p.count for p in patterns) < 1.001 * total_tokens / 512
    )


def assert_contiguous(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packs_sample_documents(spark):
    tokenizer = Tokenizer.from_str(Vocabulary.load("word_bpe_49k.json", 1).definition)
    expected = []
    for row in spark.read.parquet(f"{get_sample_dir()}/documents.parquet").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    row.doc_id,
                    piece,
                    piece * 4096,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = packed_sequences(spark, get_sample_dir()).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = assert_contiguous(rows, 4096)
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1


def test_assembles_sequences_from_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a " * 63),
        (3, "a " * 64),
        (3, "a " * 64),
        (4, make_text(0, 9000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "length", "ids")
    packed_df = pack(
        tokenize_into_pieces(docs, Vocabulary.load("word_bpe_49k.json", 1), 64), 64
    )
    pieces = packed_df.collect()
    sequences = {row[0]: row.ids for row in assemble_sequences(packed_df).collect()}
    short_doc_pieces = sorted(
        (row.doc_id or 0, row.length) for row in pieces if row.doc_id != 4
    )
    assert short_doc_pieces == [
        (0, 64),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (3, 64),
        (3, 64),
    ]
    assert {key: len(ids) // 4 for key, ids in sequences.items()} == assert_contiguous(
        pieces, 64
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )


def test_skewed_lengths_and_conflicting_columns(spark, unmerged_partitions):
    pieces_df = frame(
        spark, [(i % 900, 0, 3 if i % 5 else 7) for i in range(1000)], PIECES_SCHEMA
    )
    rows = pack(
        with_conflicting_columns(pieces_df, "rank", "row", "Offset"), 10
    ).collect()
    assert len(rows) == 1000 and len(assert_contiguous(rows, 10)) == 400
    assert {(row.rank, row.row, row["odd.name"]) for row in rows} == {("extra",) * 3}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(frame(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []
