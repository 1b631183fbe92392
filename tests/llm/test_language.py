"""Tests for cross-parsing against naive substring search, and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import language
from factorloom.llm.language import (
    CrossParser,
    ByteColumns,
    LanguageModel,
    document_languages,
    normalize,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    frame,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)


def make_labelled_texts(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "lang string, text string"), "draw", "n"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_text(seed, 60, lang)) for lang in SYLLABLES for seed in range(30)
    ]
    return LanguageModel.fit(
        make_labelled_texts(
            spark, [*rows, *rows, (None, "x"), ("dd", None), ("ee", "1")]
        )
    )


def count_greedy_phrases(sample, text):
    count, phrase = 0, b"?"
    for byte in text:
        phrase += bytes([byte])
        if phrase not in sample:
            count, phrase = count + 1, bytes([byte])
    return count


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40).map(str.encode),
    st.lists(st.text("abcd", max_size=40).map(str.encode), min_size=1, max_size=3),
    st.sampled_from([3, 4, 50]),
)
def test_automaton_counts_greedy_phrases_across_lanes(sample, texts, lane_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "_LANE", lane_size)
        patch.setattr(language, "_RUN_UP", 2)
        phrase_counts = CrossParser(sample).phrases(ByteColumns.of(texts))
    assert phrase_counts.tolist() == [
        count_greedy_phrases(sample, text) for text in texts
    ]


def test_predictions_match_naive_greedy_parser(spark, model):
    texts = [make_text(50, 700, lang) for lang in SYLLABLES] + [
        "kalo mita " * 700,
        make_text(1, 60) * 9,
    ]
    rows = (
        make_documents(spark, enumerate(texts)).select(model.predict("text")).collect()
    )
    for (prediction,), text in zip(rows, normalize(texts), strict=True):
        bits, lang = min(
            (count_greedy_phrases(sample, text) * np.log2(len(sample)), lang)
            for lang, sample in model.samples.items()
        )
        assert (prediction.lang, prediction.bits_per_byte) == (
            lang,
            pytest.approx(bits / len(text)),
        )


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path):
    results = []
    for variant in ("true", "false"):
        rows = []
        for i, lang in enumerate([*SYLLABLES] * 20):
            is_mislabelled = variant == "false" and zlib.crc32(str(i).encode()) % 4 == 2
            rows.append(
                (i, make_text(i, 30, lang), "xx" if is_mislabelled else lang, variant)
            )
        docs = frame(
            spark, rows, "doc_id bigint, text string, lang string, source string"
        )
        docs.write.parquet(f"{tmp_path}/{variant}/documents.parquet")
        results.append(
            sorted(document_languages(spark, f"{tmp_path}/{variant}").collect())
        )
    assert results[0] == results[1]


def test_normalize_folds_case_and_strips_non_letters():
    assert normalize(["Größe 12,\nÉTÉ", "", "42"]) == [
        " grösse été ".encode(),
        b"  ",
        b"  ",
    ]


def test_edge_case_rows(spark, model):
    # Classifying only the start of the long text would predict the wrong language.
    long_text = f"{make_text(99, 2_000, 'aa')} {make_text(99, 100_000, 'cc')}"
    texts = [
        make_text(99, 8, "bb").upper(),
        long_text,
        None,
        "",
        "12 + 3!",
        "только кириллица",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts * 2]), "lang", "score"
    )
    predictions = [row[0] for row in docs.select(model.predict("text")).collect()]
    assert set(model.samples) == set(SYLLABLES) and predictions[:6] == predictions[6:]
    assert [prediction.lang for prediction in predictions[:5]] == [
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [round(prediction.score, 2) for prediction in predictions[:6]] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert [row.text for row in model.keep_identified(docs).collect()] == texts[:2] * 2
    assert model.keep_identified(docs, languages=["bb"]).count() == 2


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel({"zz": b" same ", "yy": b" same "})
    assert make_documents(spark, [(1, "same")]).select(
        tied_model.predict("text")
    ).first()[0][:2] == ("yy", 0.5)


def test_samples_respect_limits_without_truncating_texts(spark):
    texts = [
        (lang, make_text(seed, 20, lang)) for lang in SYLLABLES for seed in range(40)
    ]
    train_df = make_labelled_texts(spark, [*texts, ("aa", make_text(99, 5_000))])
    for limits, allowed_counts in [
        ({"sample_texts": 5}, {5}),
        ({"sample_chars": 500}, {2, 3, 4}),
    ]:
        for sample in LanguageModel.fit(train_df, **limits).samples.values():
            n_complete_texts = sum(
                text in sample for text in normalize([text for _, text in texts])
            )
            assert (
                n_complete_texts in allowed_counts
                and len(sample.split()) == 20 * n_complete_texts
            )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(train_df, max_languages=2)


def test_empty_tables(spark, model):
    untrained = LanguageModel.fit(make_labelled_texts(spark, []))
    assert (
        make_documents(spark, [(1, "text")])
        .select(untrained.predict("text"))
        .first()[0]
        .lang
        == "und"
    )
    assert model.keep_identified(make_documents(spark, [])).collect() == []


def test_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{get_sample_dir()}/documents.parquet")
    rows = document_languages(spark, get_sample_dir()).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
