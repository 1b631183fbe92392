"""Tests for pipeline stages, chained and in isolation. All texts and addresses are synthetic."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from factorloom.llm.tokens import Vocabulary
from factorloom.sources.scratch import stored
from tests.llm.corpus import (
    replace_words,
    frame,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = make_text(50, 30)
TEXTS = {
    **{i: make_text(i, 80) for i in range(1, 6)},
    6: make_text(6, 60_000),
    7: f"{make_text(7, 40)} jo@example.org",
    8: f"{make_text(8, 40)} {BENCHMARK_ITEM}",
    9: replace_words(make_text(1, 80), 40),
    10: make_text(2, 80),
    11: None,
    12: "",
    13: "1234 !!",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    frame(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_chained_stages_handle_edge_case_rows(spark, folder):
    rows = [(i, text, "aa", "web", len(text or "")) for i, text in TEXTS.items()]
    rows += [rows[2], (None, make_text(14, 80), None, None, None)]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "score", "kept", "item_id", "length"
    )
    current_df, results = docs, []
    for _, stage in corpus_pipeline.STAGES:
        current_df = stored(stage(spark, current_df, folder))
        results.append(current_df)

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    ids_by_stage = [
        sorted(row.doc_id or 0 for row in result.collect()) for result in results[:-1]
    ]
    assert ids_by_stage == [
        sorted([*range(11), 3]),
        [*range(9)],
        [*range(8)],
        [*range(8)],
    ]
    masked = f"{make_text(7, 40)} [EMAIL]"
    for row in results[3].dropna(subset="doc_id").collect():
        assert row.text == (masked if row.doc_id == 7 else TEXTS[row.doc_id])
        assert row.n_chars == len(row.text)

    tokenizer = Tokenizer.from_str(Vocabulary.load("word_bpe_49k.json", 1).definition)
    tokens = np.array(
        [*tokenizer.encode(masked, add_special_tokens=False).ids, 1], "<u4"
    )
    pieces = {row.doc_id or 0: row for row in results[-1].collect()}
    assert sorted(pieces) == [*range(8)] and pieces[7].ids_crc32 == zlib.crc32(tokens)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("near_dedup", [0, 0, 1, 3, 4, 5]),
        ("decontamination", [0, 0, 1, 2, 3, 4, 4]),
        ("pii", [0, 0, 1, 2, 3, 4, 4, 5]),
        ("packing", [0, 0, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_downstream_stage_handles_unfiltered_rows(spark, folder, name, expected):
    texts = [(1, None), (2, ""), (3, "!!"), *[(4, make_text(1, 9)), (None, None)] * 2]
    texts.append((5, f"{make_text(2, 20_000)} {BENCHMARK_ITEM}"))
    rows = [
        (i, text, None, None, None if text is None else len(text)) for i, text in texts
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "root", "wording", "row", "piece"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    actual = (
        result_df.filter("piece = 0") if name == "packing" else result_df
    ).collect()
    assert sorted(row.doc_id or 0 for row in actual) == expected
    assert name == "packing" or set(actual) <= set(docs.collect())


def test_rejects_unlabelled_corpus(spark, folder):
    docs = frame(spark, [(1, make_text(1, 20), None, "web", 0)], DOCUMENTS_SCHEMA)
    with pytest.raises(ValueError, match="no document has a lang"):
        corpus_pipeline.identify_languages(spark, docs, folder)


def test_written_sequences_contain_every_piece_at_its_offset(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, get_sample_dir("sf0.001"), f"{tmp_path}/sequences"
    ).collect()
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        piece_bytes = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(piece_bytes) == piece.ids_crc32


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
