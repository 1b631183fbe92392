"""Helpers for running vectorized text processing in Spark tasks, in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from factorloom.operators.vectors import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

Built = TypeVar("Built")
Columns = dict[str, Any]

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already configures a size.

    Several copies of a batch are in memory at once, so Spark's 64 MB default uses about 300 MB per
    running task. The setting is not restored because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast ``factory`` and return a getter that caches its result once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each below ``target_size`` excluding its last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
    return (slice(int(start), int(end)) for start, end in pairwise(bounds))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``target_bytes`` each, without splitting any text."""
    return runs(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def split_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def iter_sorted_groups(batches: Batches, key_col: str) -> Iterator[pa.Table]:
    """Yield one table per value of the integer column ``key_col``. Input must be sorted by it."""
    group_batches: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise([*find_run_starts(keys), len(keys)]):
            if group_batches and keys[start] != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            current_key = keys[start]
            group_batches.append(batch[start:end])
    if group_batches:
        yield pa.Table.from_batches(group_batches)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with the empty string."""
    return texts.fill_null("").to_numpy(zero_copy_only=False).tolist()


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def make_text_udf(
    kernel: Callable[[pa.Array], Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a ``kernel`` that returns one ``return_type`` value per text."""
    _set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(kernel(texts[row_slice]), arrow_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields dicts of columns, casting them to ``schema``."""
    _set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for columns in kernel(batches):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, arrow_schema)

    return df.mapInArrow(apply, schema)
