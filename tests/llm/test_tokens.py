"""Test that encoding matches the reference tokenizer and token files round-trip losslessly."""

import json
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm.token_files import (
    BytePlaneReader,
    BytePlaneWriter,
    read_tokens,
    token_file_contents,
    write_tokens,
)
from factorloom.llm.tokens import ID_DTYPE, Encoder, Vocabulary
from tests.llm.corpus import (
    make_documents,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [*"aZé'st  \n\t.,=<1İΣßя×漢😀̸́ \0_`{", "'ll", "<|endoftext|>", "word"]


@cache
def both(name):
    vocabulary = Vocabulary.load(name, end_id=0)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert both(name)[0].wordwise
    assert_same_ids(*both(name), texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load(BYTE_LEVEL, 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    serialized = json.dumps(definition)
    assert_same_ids(
        Encoder(Vocabulary(serialized, 0)),
        Tokenizer.from_str(serialized),
        ["one,two.three"],
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_word_cache_handles_collisions_and_oversized_words(name):
    encoder = Encoder(Vocabulary.load(name, end_id=0), remembered_words=7)
    same_prefix_words = [
        f" {'ab' * 12}"[:size] + suffix for size in range(20, 26) for suffix in "xy"
    ]
    for seed in range(10):
        assert_same_ids(
            encoder,
            both(name)[1],
            [make_text(seed % 3, 50), " ßяßяßяßяßя", "\0", "\0\0"],
        )
    for word in same_prefix_words * 2:
        assert_same_ids(encoder, both(name)[1], [word])
    assert len(encoder._memory._table) == 7


def serialize_plane_file(ids, block_size):
    stream = pa.BufferOutputStream()
    writer = BytePlaneWriter(stream, block_size, level=1)
    writer.append(pa.array([7]), np.array(ids, ID_DTYPE), np.array([0, len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.integers(1, 9), st.data())
def test_reads_arbitrary_token_ranges(ids, block_size, data):
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    reader = BytePlaneReader(pa.BufferReader(serialize_plane_file(ids, block_size)))
    assert reader.read(start, end).tolist() == ids[start:end]


def test_byte_plane_compression_and_corruption_detection():
    ids = np.random.default_rng(0).zipf(1.3, 100_000) % 50_000
    content = bytearray(serialize_plane_file(ids, 1 << 16))
    assert len(content) < 1.2 * len(ids)
    with pytest.raises(ValueError, match="not a complete token file"):
        BytePlaneReader(pa.BufferReader(content[:-1]))
    content[500] ^= 1  # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        BytePlaneReader(pa.BufferReader(content)).read(0, 10)


def test_round_trip_of_edge_case_rows(spark, tmp_path, unmerged_partitions):
    sorted_rows = [(None, "no id"), (-5, None), (0, ""), (3, "a"), (3, "a"), (3, "b")]
    sorted_rows += [
        (4, make_text(0, 60_000)),
        *((i, make_text(i, 40)) for i in range(5, 200)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, sorted_rows[::-1]), "start", "ids", "file"
    )
    output_dir = str(tmp_path / "token files")
    vocabulary = Vocabulary.load(BYTE_LEVEL, 0)
    manifest = write_tokens(docs, vocabulary, output_dir, block_ids=1000, file_ids=2000)
    # An orphaned file from a failed task attempt must be ignored on read.
    (tmp_path / "token files" / "000000-0000-lost.planes").write_bytes(b"half a file")

    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    expected = [
        reference_token_ids(both(BYTE_LEVEL)[1], text) for _, text in sorted_rows
    ]
    assert manifest.count() > 8
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in sorted_rows]
    assert [np.frombuffer(row.ids, ID_DTYPE).tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs, vocabulary, output_dir)


def test_no_documents(spark, tmp_path):
    write_tokens(
        make_documents(spark, []), Vocabulary.load(BYTE_LEVEL, 0), str(tmp_path)
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_sample_documents(spark):
    sample_dir = get_sample_dir("sf0.001")
    expected = []
    start = 0
    for row in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(reference_token_ids(both(BYTE_LEVEL)[1], row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_contents(spark, sample_dir).collect()) == expected
