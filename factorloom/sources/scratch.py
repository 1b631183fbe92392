"""Intermediate results stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from typing import NamedTuple, ParamSpec
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from factorloom.functions.names import quote_names
from factorloom.sources.files import resolve_hadoop_path

Arguments = ParamSpec("Arguments")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FIELD_BYTES = 8
_scratch_tables: ContextVar[list[str] | None] = ContextVar("own_tables", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and f"{Path(urlparse(configured_dir).path)}/" in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Use for results that are reused."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    Unlike a checkpoint, the table has real size statistics. Iterative algorithms need these: size
    estimates multiply with every join, until planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    if (tracked_paths := _scratch_tables.get()) is not None:
        tracked_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SizedFrame(NamedTuple):
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Write a scratch table, observing its size during the write to avoid a second job."""
    field_sizes = map(
        _estimate_bytes,
        map(F.col, quote_names(df.columns)),
        (field.dataType for field in df.schema),
    )
    observation = Observation()
    stored_df = stored(
        df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(sum(field_sizes)).alias("size"),
        )
    )
    return SizedFrame(stored_df, observation.get["rows"], observation.get["size"] or 0)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    payload_bytes = F.lit(0).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes += F.octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StructType):
        payload_bytes += sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    return F.coalesce(payload_bytes, F.lit(0)) + _FIELD_BYTES


@contextmanager
def own_tables_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``stored`` created within this context."""
    tracked_paths: list[str] = []
    token = _scratch_tables.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for table_path in tracked_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, table_path)
            fs.delete(hadoop_path, True)


def self_cleaning(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result, then delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with own_tables_released(SparkSession.active()):
            return caller_context.run(stored, job(*args, **kwargs))

    return wrapper


def broadcast_if_small(df: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Materialize a narrow, typically small DataFrame and broadcast it if within the row limit.

    Larger inputs use a shuffle join, where adaptive execution splits the other side's skewed keys.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_broadcast_rows
        else materialized_df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted coefficients) via Arrow, avoiding Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
