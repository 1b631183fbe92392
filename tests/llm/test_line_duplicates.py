"""Tests that the perfect hash is minimal and exact, and both lookup modes drop the same lines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorloom.llm import frames
from factorloom.llm.line_duplicates import (
    WORKER_BYTES,
    LineIndex,
    deduplicated_lines,
    drop_repeated_lines,
)
from factorloom.llm.perfect_hash import KEY_DTYPE, CountTable
from factorloom.session import settings_applied
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_reference_sql,
    make_documents,
    make_text,
    get_sample_dir,
    read_sample_table,
    with_conflicting_columns,
)

parametrize_worker_bytes = pytest.mark.parametrize("worker_bytes", [WORKER_BYTES, -1])


def random_keys(seed, count):
    return np.frombuffer(np.random.default_rng(seed).bytes(16 * count), KEY_DTYPE)


@pytest.mark.parametrize("count", [1, 2, 63, 100_000])
def test_perfect_hash_is_minimal_and_returns_exact_counts(count):
    keys = random_keys(1, count)
    counts = 10**12 // np.arange(1, count + 1) ** 3 + 1
    table = CountTable.from_bytes(CountTable.build(keys, counts).to_bytes())
    assert sorted(table.slots(keys)) == list(range(count))
    assert (table.lookup(keys) == counts).all()
    assert not table.lookup(random_keys(2, 50_000)).any()
    assert len(table.to_bytes()) < 2_000 + 6 * count + 16 * 63


def test_distinguishes_keys_with_equal_high_or_low_bits():
    keys = np.array([(high, low) for high in range(40) for low in range(40)], KEY_DTYPE)
    counts = np.arange(1, len(keys) + 1)
    assert (CountTable.build(keys, counts).lookup(keys) == counts).all()


def test_sample_documents_match_reference_sql_without_join_or_shuffle(spark):
    result_df = deduplicated_lines(spark, get_sample_dir())
    expected = run_reference_sql(
        "deduplicated_lines", documents=read_sample_table(spark, "documents")
    )
    assert_same_rows(result_df.toArrow(), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        sum(expected["n_dropped"].to_pylist())
        and "Join" not in plan
        and "Exchange" not in plan
    )


@parametrize_worker_bytes
def test_edge_case_rows(spark, tmp_path, worker_bytes):
    rows = [
        *(
            (i, f"{make_text(i, 4)}\n\n \tAccept COOKIES\r\n\x0b\nÉ{i % 2}\n")
            for i in range(10)
        ),
        *(
            (20 + i, f"nine\nnine\naccept cookies\n\xa0accept cookies{i}")
            for i in range(9)
        ),
        *[(40, "A repeated row\né")] * 10,
        (41, "É\n\xa0accept cookies\n\x1caccept cookies"),
        (42, None),
        (43, ""),
        (None, "accept cookies"),
        (44, "\n".join(f"{i}\naccept cookies" for i in range(30_000))),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_lines", "lines", "row", "content", "dropped"
    )
    index = LineIndex.build(docs, f"{tmp_path}/行 index", shard_lines=2_000)
    cleaned_df = index.drop_common_lines(docs, worker_bytes=worker_bytes)
    actual = cleaned_df.withColumn("kept_sha256", F.sha2("text", 256)).toArrow()
    expected = run_reference_sql(
        "deduplicated_lines", documents=docs.select("doc_id", "text")
    )
    assert_same_rows(actual.select(expected.schema.names), expected)
    assert index.n_shards >= 15 and set(actual["content"].to_pylist()) == {"extra"}


@parametrize_worker_bytes
def test_saved_index_cleans_new_documents_at_any_threshold(
    spark, tmp_path, worker_bytes
):
    corpus = make_documents(
        spark, [(i, f"Menu\nok\nfooter {i % 2}\nown {i}") for i in range(300)]
    )
    LineIndex.build(corpus, str(tmp_path), min_chars=3)
    index = LineIndex.open(spark, str(tmp_path))
    new_docs = make_documents(spark, [(1, "MENU\nnew\nok\nfooter 1\nown 1")])
    for threshold, expected in [(300, "new\nok\nfooter 1\nown 1"), (1, "new\nok")]:
        assert (
            index.drop_common_lines(new_docs, threshold, worker_bytes).first().text
            == expected
        )


@pytest.mark.parametrize("copied", ["A page that was copied\nmenu", ""])
def test_large_duplicate_group_does_not_skew_partitions(
    spark, tmp_path, monkeypatch, copied
):
    unique_text = F.format_string("The page with number %d\nmenu", "id")
    text = F.when(F.col("id") % 2 == 0, copied).otherwise(unique_text)
    docs = spark.range(0, 6_400, numPartitions=16).select("id", text.alias("text"))
    index = LineIndex.build(docs, str(tmp_path))
    monkeypatch.setattr(frames, "_MAX_BROADCAST_BYTES", -1)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings_applied(spark, shuffle_conf):
        cleaned_df = index.drop_common_lines(docs, worker_bytes=-1)
        result_pdf = (
            cleaned_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
    assert result_pdf.text.tolist() == [
        f"The page with number {i}" * (i % 2) for i in range(6_400)
    ]
    assert result_pdf.task.value_counts().max() < 1_200 and index.n_shards == 1


def test_empty_input_and_empty_index(spark, tmp_path):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []
    index = LineIndex.build(make_documents(spark, [(1, None)]), str(tmp_path))
    for worker_bytes in (WORKER_BYTES, -1):
        cleaned_df = index.drop_common_lines(
            make_documents(spark, [(1, "a\n")]), 1, worker_bytes
        )
        assert cleaned_df.collect() == [(1, "a\n", 2, 0)]
