"""Tests for exact lookups in the learned boundary index and fill-in-the-middle round trips."""

import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factorloom.llm.fill_in_middle import (
    FillInMiddle,
    build_boundary_index,
    fit_segments,
    infilling_examples,
    offset_after,
)
from factorloom.sources.scratch import stored
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_reference_sql,
    make_documents,
    make_text,
    get_sample_dir,
    read_sample_table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "<",
    "é😀@[`{Zz\r\n\0",
    "<P <S<M >>",
    "a <S> b",
    "x" * 900 + "1" * 300,
]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 400), min_size=1, max_size=80), st.integers(0, 127))
def test_segments_respect_error_bound_and_residuals_restore_offsets(gaps, max_error):
    offsets = np.cumsum(gaps)
    breaks = np.array([0, len(gaps) // 2])
    starts, slopes, residuals = fit_segments(offsets, breaks, max_error)
    assert set(breaks) <= set(starts) and np.abs(residuals).max() <= max_error
    for rank, offset in enumerate(offsets):
        start, slope = max(
            segment for segment in zip(starts, slopes) if segment[0] <= rank
        )
        assert offsets[start] + int((rank - start) * slope) + residuals[rank] == offset


def test_regular_text_needs_few_segments():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 8, 200_000))
    assert len(fit_segments(offsets, np.array([0]), 127)[0]) < 100


def test_index_returns_every_boundary_offset(spark):
    texts = [*EDGE_CASE_TEXTS, make_text(1, 300)]
    indexed_df = make_documents(spark, enumerate(texts)).withColumn(
        "index", build_boundary_index("text", 3)
    )
    ranks_df = stored(indexed_df).withColumn(
        "rank", F.explode(F.sequence(F.lit(0), "index.n"))
    )
    actual = ranks_df.select(
        "doc_id", "rank", offset_after(F.col("index"), F.col("rank"))
    ).collect()
    token_lengths = [
        map(len, re.findall("[A-Za-z]+|[^A-Za-z]", text or "")) for text in texts
    ]
    boundaries = [
        enumerate(accumulate(lengths, initial=0)) for lengths in token_lengths
    ]
    assert sorted(actual) == [
        (i, *boundary)
        for i, doc_boundaries in enumerate(boundaries)
        for boundary in doc_boundaries
    ]


def test_sample_documents_match_reference_sql(spark):
    expected = run_reference_sql(
        "infilling_examples", documents=read_sample_table(spark, "documents")
    )
    assert_same_rows(infilling_examples(spark, get_sample_dir()).toArrow(), expected)


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 12, -5),
        (None, "no id"),
        (3, "a b"),
        (1, make_text(2, 150_000)),
    ]
    docs = make_documents(spark, [*rows, rows[-2]])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = infilling_examples(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_reference_sql("infilling_examples", documents=docs))
    assert set(actual["form"].to_pylist()) == {"plain", "psm", "spm"}


def test_stored_index_supports_other_seeds_and_sentinels_without_python_udfs(spark):
    docs = make_documents(spark, [(i, make_text(i, 40)) for i in range(20)])
    indexed_df = with_conflicting_columns(
        stored(docs.withColumn("cuts", build_boundary_index("text"))), "form", "low"
    )
    fim = FillInMiddle(2, 100, 50, "<|pre|>", "<|suf|>", "<|mid|>")
    examples_df = fim.apply(indexed_df, "cuts").withColumn("restored", fim.restored())
    assert "Python" not in examples_df._jdf.queryExecution().executedPlan().toString()
    rows = examples_df.collect()
    assert all(row.restored == row.text and "<|mid|>" in row.output for row in rows)
    assert {(row.form, row.low) for row in rows} == {("psm", "extra"), ("spm", "extra")}
    first_epoch_df = (
        FillInMiddle(percent=100).apply(docs).select("doc_id", "prefix_chars")
    )
    assert {row.doc_id: row.prefix_chars for row in rows} != dict(
        first_epoch_df.collect()
    )


@pytest.mark.parametrize("mark", ["", "<S>", "##", "S>", ">x"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(prefix_mark=mark)


def test_empty_input(spark):
    assert FillInMiddle().apply(make_documents(spark, [])).collect() == []
