"""Matrix operations on executors, for models that cannot be written as column expressions.

A *vector frame* has one row per entity and a ``cells`` column: an array of structs that hold a
position and one or more values. Positions are days of a year or months of the sample, so the width
is bounded by the calendar while the rows are distributed across the cluster. A *kernel* receives a
batch of rows as one dense matrix per value field, with NaN for missing cells.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Kernel = Callable[..., np.ndarray]
Batches = Iterable[pa.RecordBatch]

DAYS_IN_YEAR = 366
_CHUNK_VALUES = 16_384


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's kernels by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def to_vectors(
    df: DataFrame,
    keys: Sequence[str | Column],
    position: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Aggregate rows into a vector frame. Rows must be unique per key and ``position``."""
    cell = F.struct(position.alias("position"), *value_cols)
    return df.groupBy(*keys).agg(F.collect_list(cell).alias("cells"))


def columns_to_cells(columns: Sequence[str]) -> Column:
    """Pack the given columns, in order, into a ``cells`` column."""
    return F.transform(F.array(*columns), lambda value, i: F.struct(i, value)).alias(
        "cells"
    )


def to_dense_matrices(cells: pa.ListArray, width: int) -> list[np.ndarray]:
    """Convert a ``cells`` column to one dense matrix per value field."""
    positions, *value_arrays = cells.flatten().flatten()
    row_indices = np.repeat(np.arange(len(cells)), cells.value_lengths())
    matrices = [np.full((len(cells), width), np.nan) for _ in value_arrays]
    for matrix, values in zip(matrices, value_arrays):
        matrix[row_indices, positions.to_numpy()] = values.to_numpy(
            zero_copy_only=False
        )
    return matrices


def split_batches_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split each batch into one sub-batch per distinct value of ``key``."""
    for batch in batches:
        for group in pc.unique(batch[key]):
            yield group.as_py(), batch.filter(pc.equal(batch[key], group))


def map_vectors(
    vectors: DataFrame, key: str, width: int, kernel: Kernel, output_cols: Sequence[str]
) -> DataFrame:
    """Replace ``cells`` with the columns of ``kernel(key, *matrices)``, named ``output_cols``."""
    passthrough_df = vectors.drop("cells")
    schema = ", ".join(
        [passthrough_df.schema.toDDL(), *(f"{name} double" for name in output_cols)]
    )

    def apply_kernel(batches: Batches) -> Batches:
        for group, batch in split_batches_by_key(batches, key):
            results = kernel(group, *to_dense_matrices(batch["cells"], width))
            passthrough = batch.drop_columns("cells")
            columns = [
                *passthrough.columns,
                *(pa.array(column) for column in results.T),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough.schema.names, *output_cols]
            )

    return vectors.mapInArrow(apply_kernel, schema)


def sum_vectors(
    vectors: DataFrame, key: str, width: int, kernel: Kernel
) -> dict[object, np.ndarray]:
    """Return the flattened sum of ``kernel(key, *matrices)`` over all batches for each ``key``.

    Intended for low-cardinality keys, such as years. Each task sums its own batches, and the
    partial sums are merged in chunks across the cluster, so the driver collects only one total
    per key.
    """
    schema = (
        f"key {vectors.schema[key].dataType.simpleString()}, start bigint, chunk binary"
    )

    def to_record_batch(
        totals: dict[tuple, np.ndarray], key_type: pa.DataType
    ) -> pa.RecordBatch:
        keys, starts = zip(*totals)
        chunks = [total.tobytes() for total in totals.values()]
        return pa.record_batch(
            {"key": pa.array(keys, key_type), "start": starts, "chunk": chunks}
        )

    def compute_partial_sums(batches: Batches) -> Batches:
        totals: dict[tuple, np.ndarray] = {}
        for group, batch in split_batches_by_key(batches, key):
            flat = (
                kernel(group, *to_dense_matrices(batch["cells"], width))
                .astype(float)
                .ravel()
            )
            for start in range(0, flat.size, _CHUNK_VALUES):
                chunk = flat[start : start + _CHUNK_VALUES]
                totals[group, start] = totals.get((group, start), 0) + chunk
        if totals:
            yield to_record_batch(totals, batch[key].type)

    def merge_partial_sums(batches: Batches) -> Batches:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for group, start, chunk in zip(*batch.to_pydict().values()):
                totals[group, start] = totals.get((group, start), 0) + np.frombuffer(
                    chunk
                )
        if totals:
            yield to_record_batch(totals, batch["key"].type)

    partial_sums = vectors.select(key, "cells").mapInArrow(compute_partial_sums, schema)
    merged_sums = partial_sums.repartition("key", "start").mapInArrow(
        merge_partial_sums, schema
    )
    chunks: dict[object, list[np.ndarray]] = {}
    for group, _, chunk in sorted(merged_sums.collect(), key=lambda row: row.start):
        chunks.setdefault(group, []).append(np.frombuffer(chunk))
    return {group: np.concatenate(parts) for group, parts in chunks.items()}
