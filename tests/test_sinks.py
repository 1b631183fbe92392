"""Tests for replacing a stored table safely and sorting a panel without recomputing it."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from factorloom.plans.daily import profile_trade_keys
from factorloom.session import settings_applied
from factorloom.sources import sinks
from factorloom.sources.schemas import PANEL_KEY
from factorloom.sources.sinks import (
    build_panel_writer,
    replace_table,
    restore_if_missing,
)
from tests.probes import mount_viewfs


def ids(spark, path):
    return sorted(row.id for row in spark.read.parquet(str(path)).collect())


def test_table_can_be_replaced_by_a_query_over_itself(spark, tmp_path):
    path = f"{mount_viewfs(spark, tmp_path)}/表 1"
    original_df = replace_table(spark.range(3), path)
    replace_table(original_df.selectExpr("id + 10 AS id"), f"{path}/")
    (backup_path,) = (tmp_path / "_superseded" / "表 1").iterdir()
    assert ids(spark, path) == [10, 11, 12] and ids(spark, backup_path) == [0, 1, 2]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["_superseded", "表 1"]


def test_partially_failed_table_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_move = sinks._move
    replace_table(spark.range(2), path)

    def fail_on_staging_move(spark, source, target):
        if "draft" in source:
            raise OSError("made-up failure")
        original_move(spark, source, target)

    monkeypatch.setattr(sinks, "_move", fail_on_staging_move)
    with pytest.raises(OSError, match="made-up"):
        replace_table(spark.range(5), path)
    assert ids(spark, path) == [0, 1] and not restore_if_missing(spark, path)


@pytest.fixture
def trades(spark):
    """Return skewed trades in which a third of the rows are exact duplicates of one trade."""
    return spark.range(0, 60_000, 1, 64).selectExpr(
        "IF(id % 3 = 0, 50, id % 101) AS stock_id",
        "date_add(DATE '2020-01-01', int(IF(id % 3 = 0, 400, id % 997))) AS trade_date",
        "TIMESTAMP_NTZ '2024-01-01' AS received_at",
        "year(trade_date) AS year",
    )


def test_range_partitions_are_sorted_contiguous_and_balanced(spark, trades):
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "11"}):
        partitioned_df = profile_trade_keys(trades).in_ranges(
            trades.withColumn("range", F.lit("extra"))
        )
    rows = (
        partitioned_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    keys = list(rows[PANEL_KEY].itertuples(index=False))
    assert len(keys) == 60_000 and all(a <= b for a, b in pairwise(keys))
    assert (
        rows.task.nunique() == 11
        and rows.task.value_counts(normalize=True).max() < 0.15
    )
    assert set(rows["range"]) == {"extra"}


def test_sorted_write_computes_panel_once(spark, trades, tmp_path):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    panel = trades.coalesce(4).mapInArrow(count_rows, trades.schema)
    build_panel_writer(panel, profile_trade_keys(trades)).parquet(
        str(tmp_path / "panel")
    )
    assert rows_computed.value == 60_000
    panel.repartitionByRange(*PANEL_KEY).write.parquet(str(tmp_path / "sampled"))
    assert rows_computed.value >= 3 * 60_000
    stored_df = spark.read.parquet(str(tmp_path / "panel"))
    assert stored_df.where(F.col("trade_date") == date(2021, 2, 4)).count() > 20_000
