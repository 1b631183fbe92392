"""Parquet table writers that preserve the previous version if a write fails."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from factorloom.functions.names import quote_names
from factorloom.operators.balance import KeyProfile
from factorloom.sources.files import JsonRecordStore, resolve_hadoop_path
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import PANEL_KEY, Table

SUPERSEDED_DIR = "_superseded"
COMPRESSION = "zstd"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging directory that replaces ``path`` if the block succeeds.

    The previous version stays readable until the swap, even from within the block. It is then
    archived in the sibling ``_superseded`` directory, for ``restore_if_missing`` or a retention
    policy to handle. The swap takes two renames, which object stores implement as copies.
    """
    parent, name = _split_path(spark, path)
    path = f"{parent}/{name}"
    staging_path = f"{parent}/_{name}-draft-{uuid.uuid4().hex}"
    backup_path = (
        f"{parent}/{SUPERSEDED_DIR}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    try:
        yield staging_path
        target_exists = name in JsonRecordStore(spark, parent)
        if target_exists:
            _move(spark, path, backup_path)
        try:
            _move(spark, staging_path, path)
        except BaseException:
            if target_exists:
                restore_if_missing(spark, path)
            raise
    finally:
        fs, hadoop_staging_path = resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_staging_path, True)


def restore_if_missing(spark: SparkSession, path: str) -> bool:
    """Restore the latest superseded version if ``path`` is missing, e.g. after a crash mid-swap."""
    parent, name = _split_path(spark, path)
    versions = JsonRecordStore(spark, f"{parent}/{SUPERSEDED_DIR}/{name}")
    if name in JsonRecordStore(spark, parent) or not versions.names():
        return False
    _move(spark, f"{versions.location}/{versions.names()[-1]}", path)
    return True


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = JsonRecordStore(spark, path).location.rpartition("/")
    return parent, name


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"cannot move {source} to {target}")


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return read_written_table(df, path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table via a staging directory (see ``replacing``) and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return read_written_table(df, path)


def read_written_table(written_df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema and column order of ``written_df``."""
    stored_df = written_df.sparkSession.read.schema(written_df.schema).parquet(path)
    return stored_df.select(*quote_names(written_df.columns))


def write_tables(data: MarketData, tables: Iterable[Table], output_dir: str) -> None:
    """Write tables in the layout that ``MarketData.from_tables`` expects."""
    for table in tables:
        vendor_names = {field.name: field.source for field in table.fields}
        vendor_df = data[table].withColumnsRenamed(vendor_names)
        create_table(vendor_df, f"{output_dir}/{table.name}.parquet")


def build_panel_writer(
    panel_df: DataFrame, keys: KeyProfile | None = None
) -> DataFrameWriter:
    """Return a writer that partitions by year, with each file sorted by stock and date.

    By default each task writes its own rows without a shuffle. Passing ``keys``, the key profile
    of the panel's trades, range-partitions the files by stock at the cost of a full shuffle.
    """
    sorted_df = (
        keys.in_ranges(panel_df) if keys else panel_df.sortWithinPartitions(*PANEL_KEY)
    )
    return sorted_df.write.partitionBy("year").option("compression", COMPRESSION)
