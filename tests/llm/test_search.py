"""Tests for top-k search against exhaustive scoring, and for early termination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import search
from factorloom.llm.search import (
    Bm25,
    PostingLists,
    benchmark_search_hits,
    build_index,
    top_k_no_random_access,
    top_documents,
)
from factorloom.sources.scratch import stored
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_reference_sql,
    make_documents,
    frame,
    make_text,
    get_sample_dir,
    read_sample_table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def make_posting_lists(scores_by_term):
    postings = sum(
        (
            sorted(doc_scores.items(), key=lambda posting: -posting[1])
            for doc_scores in scores_by_term
        ),
        [],
    )
    offsets = np.cumsum([0, *map(len, scores_by_term)])
    doc_indices, scores = np.array(postings, np.int64).reshape(-1, 2).T
    return PostingLists(offsets[:-1], offsets[1:], doc_indices, scores)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.dictionaries(st.integers(0, 19), st.integers(0, 4)), max_size=5),
    st.integers(1, 22),
    st.integers(1, 8),
)
def test_top_k_matches_exhaustive_scoring_including_ties(scores_by_term, k, min_score):
    totals = [
        sum(doc_scores.get(doc_index, 0) for doc_scores in scores_by_term)
        for doc_index in range(20)
    ]
    expected = sorted(
        (-total, doc_index)
        for doc_index, total in enumerate(totals)
        if total >= min_score
    )[:k]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "_FIRST_READ", 1)
        result = top_k_no_random_access(
            make_posting_lists(scores_by_term), 20, k, min_score
        )
    assert list(zip(-result.scores, result.places)) == expected


def test_terminates_early_when_top_k_is_final_or_min_score_is_unreachable():
    correlated_lists = make_posting_lists(
        [{i: 10**6 // (i + offset) for i in range(9000)} for offset in (1, 2)]
    )
    result = top_k_no_random_access(correlated_lists, 9000, 3)
    assert result.places.tolist() == [0, 1, 2] and result.reads < 200

    anticorrelated_lists = make_posting_lists(
        [dict(enumerate(range(9000))), dict(enumerate(range(9000, 0, -1)))]
    )
    assert top_k_no_random_access(anticorrelated_lists, 9000, 3).reads == 18_000
    assert (
        top_k_no_random_access(anticorrelated_lists, 9000, 3, floor=17_950).reads < 200
    )


def test_sample_documents_match_reference_sql(spark):
    tables = {
        name: read_sample_table(spark, name) for name in ("documents", "benchmark")
    }
    expected = run_reference_sql("benchmark_search_hits", **tables)
    assert_same_rows(benchmark_search_hits(spark, get_sample_dir()).toArrow(), expected)


def test_edge_case_rows_across_many_segments_and_blocks(spark):
    rows = [
        *((100 - i, "Same tied words") for i in range(25)),
        *((200 + i, f"{make_text(i, 5 + i)} common") for i in range(40)),
        (1, None),
        (2, ""),
        (3, "?! _ \0"),
        (4, "ÉCOLE école Straße 漢字、x 😀 a_b"),
        (4, "ÉCOLE école Straße 漢字、x 😀 a_b"),
        (None, "ÉCOLE école Straße 漢字、x 😀 a_b"),
        (5, f"{make_text(99, 90_000)} needle"),
    ]
    queries = [
        "TIED tied",
        "École b 😀",
        "needle",
        None,
        "",
        "unknown",
        make_text(99, 3000),
        "common",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "term", "segment", "score", "n"
    )
    items = frame(
        spark, [*enumerate(queries), (None, "漢字、x"), (2, "needle")], ITEMS_SCHEMA
    )
    index = stored(build_index(docs, segment_bytes=600))
    hits_df = top_documents(
        index,
        with_conflicting_columns(items, "query", "rank", "terms"),
        block_queries=3,
    )
    assert index.select("segment").distinct().count() > 8
    expected = run_reference_sql(
        "benchmark_search_hits", documents=docs, benchmark=items
    )
    assert_same_rows(hits_df.toArrow(), expected)
    assert sorted(row.doc_id for row in hits_df.collect() if row.item_id == 0) == [
        *range(76, 86)
    ]


def test_bm25_score_with_custom_parameters(spark):
    docs = make_documents(spark, [(1, "a a b"), (2, "b")])
    index = stored(build_index(docs, Bm25(k1_tenths=12, b_percent=50)))
    # The IDF weight is 1000 ln 2. Length 3 with a mean of 2 gives a normalization term of 12 * 125.
    expected_score = 693 * (2 * 10**9 // (2000 + 1500))
    assert top_documents(
        index, frame(spark, [(7, "A")], ITEMS_SCHEMA), 1
    ).collect() == [(7, 1, 1, expected_score)]


def test_document_count_exceeds_segment_capacity(spark):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'w' || id AS text"
    )
    hits_df = top_documents(
        stored(build_index(docs)), frame(spark, [(1, "w69999 w5")], ITEMS_SCHEMA)
    )
    assert [row.doc_id for row in hits_df.orderBy("rank").collect()] == [5, 69_999]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, rows, items):
    index = stored(build_index(make_documents(spark, rows)))
    assert top_documents(index, frame(spark, items, ITEMS_SCHEMA)).collect() == []
