"""Helpers that inspect Spark jobs and query plans, for tests of cost rather than results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from factorloom.session import settings_applied
from factorloom.sources.files import arrow_can_open


def mount_viewfs(spark: SparkSession, local_dir: Path) -> str:
    """Mount a local directory in Hadoop ViewFs and return its URI, which Arrow cannot open."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", local_dir.as_uri()
    )
    assert not arrow_can_open(f"viewfs://{mount_table}/in")
    return f"viewfs://{mount_table}/in"


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def files_weighed(spark: SparkSession, each: str, per_task: str) -> Iterator[None]:
    """Temporarily set the file open cost to ``each`` and the max partition size to ``per_task``."""
    conf = {
        "openCostInBytes": each,
        "maxPartitionBytes": per_task,
        "minPartitionNum": "1",
    }
    with settings_applied(
        spark, {f"spark.sql.files.{key}": value for key, value in conf.items()}
    ):
        yield


def get_operators_above_scan(df: DataFrame, scan_name: str) -> list[list[str]]:
    """Return the downstream operators of each scan whose name contains ``scan_name``."""

    def walk(node: JavaObject, ancestors: list[str]) -> Iterator[list[str]]:
        if scan_name in node.nodeName():
            yield ancestors
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i), [node.nodeName(), *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan(), []))


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the DataFrame's query plan whose input includes ``column``."""
    query_execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return sum(bool(re.search(rf"\b{column}#", names)) for names in shuffle_inputs)


@contextmanager
def frames_written() -> Iterator[list[DataFrame]]:
    """Yield a list that captures the DataFrames written as Parquet in the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield written_dfs


def get_shuffle_keys(df: DataFrame) -> set[str]:
    """Return the hash partitioning columns of all shuffles in the DataFrame's query plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"hashpartitioning\(.*", plan)))
    )
