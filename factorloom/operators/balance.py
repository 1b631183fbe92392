"""Skew-aware sorts and joins for large tables.

Both need the key distribution. Spark obtains it by evaluating a DataFrame twice (for a sort), or
detects skew only if adaptive query execution is enabled and a partition is very large (for a join).
A ``KeyProfile`` instead samples the key columns of the cheap input and can be reused for any
DataFrame derived from it row for row. The sample affects query plans but never results.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from factorloom.functions.names import quote_names, make_unique_name
from factorloom.sources.scratch import create_local_dataframe

_SAMPLES_PER_TASK = 200
_MAX_SAMPLE_SIZE = 1_000_000
_MIN_RANGE_ROWS = 1_000
# Per-key sample counts below this may be sampling noise rather than skew.
_MIN_SAMPLE_COUNT = 10


class KeyProfile:
    """Sampled distribution of the rows of ``df`` over ``keys``, which must not be null.

    Rows with the same key are salted using the ``version`` column and their partition ID. If known,
    pass upper bounds for ``n_rows`` and ``max_rows_per_key`` to avoid extra Spark jobs.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        version: str,
        n_rows: int | None = None,
        max_rows_per_key: int | None = None,
    ) -> None:
        self._rows = df.select(*keys)
        self._keys = list(keys)
        self._version = version
        self._known_rows = n_rows
        self._busiest = max_rows_per_key
        self._tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def n_rows(self) -> int:
        """Upper bound on the row count."""
        return self._rows.count() if self._known_rows is None else self._known_rows

    @cached_property
    def _share(self) -> float:
        sample_size = min(_SAMPLES_PER_TASK * self._tasks, _MAX_SAMPLE_SIZE)
        return sample_size / max(self.n_rows, sample_size)

    @cached_property
    def _sample(self) -> list[tuple]:
        return sorted(map(tuple, self._rows.sample(self._share, seed=0).collect()))

    def heavy_keys(self, skew_threshold: int) -> dict[tuple, int]:
        """Return the number of salts for each key estimated to exceed ``skew_threshold`` rows."""
        if (self.n_rows if self._busiest is None else self._busiest) <= skew_threshold:
            return {}
        sample_counts = {
            key: n for key, n in Counter(self._sample).items() if n >= _MIN_SAMPLE_COUNT
        }
        salt_counts = {
            key: math.ceil(n / self._share / skew_threshold)
            for key, n in sample_counts.items()
        }
        return {key: min(n, 4 * self._tasks) for key, n in salt_counts.items() if n > 1}

    def left_join(
        self, left: DataFrame, right: DataFrame, skew_threshold: int
    ) -> DataFrame:
        """Left join on the keys, salting skewed keys in ``left`` and replicating them in ``right``."""
        skewed_keys = self.heavy_keys(skew_threshold)
        if not skewed_keys:
            return left.join(right, self._keys, "left")
        salt_col = make_unique_name("part", [*left.columns, *right.columns])
        schema = f"{self._rows.schema.toDDL()}, {salt_col} int"
        # Safe to broadcast: there are far fewer skewed keys than sampled rows.
        salt_counts = create_local_dataframe(
            left.sparkSession, [(*key, n) for key, n in skewed_keys.items()], schema
        )
        n_salts = F.coalesce(salt_col, F.lit(1))
        salted_sides = [
            side.join(F.broadcast(salt_counts), self._keys, "left").withColumn(
                salt_col, salt
            )
            for side, salt in [
                (left, F.floor(self._lot() * n_salts).cast("int")),
                (right, F.explode(F.sequence(F.lit(0), n_salts - 1))),
            ]
        ]
        return (
            salted_sides[0]
            .join(salted_sides[1], [*self._keys, salt_col], "left")
            .drop(salt_col)
        )

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the keys into range partitions of roughly equal size."""
        n_partitions = min(self._tasks, self.n_rows // _MIN_RANGE_ROWS + 1)
        sort_col, partition_col = (
            make_unique_name(name, df.columns) for name in ("place", "range")
        )
        fields = [F.col(name) for name in self._keys] + [self._lot()]
        salted_key = F.struct(*(field.alias(str(i)) for i, field in enumerate(fields)))
        keyed_df = df.withColumns({sort_col: salted_key, partition_col: F.lit(0)})
        split_points = self._cuts(n_partitions) if n_partitions > 1 else []
        bounds_json = json.dumps(
            [dict(enumerate(point)) for point in split_points], default=str
        )
        bounds = F.from_json(
            F.lit(bounds_json), ArrayType(keyed_df.schema[sort_col].dataType)
        )
        for step in (
            1 << bit for bit in reversed(range(len(split_points).bit_length()))
        ):
            reaches_bound = F.get(bounds, F.col(partition_col) + step - 1) <= F.col(
                sort_col
            )
            keyed_df = keyed_df.withColumn(
                partition_col,
                F.col(partition_col) + F.when(reaches_bound, step).otherwise(0),
            )
        partitioned_df = keyed_df.drop(sort_col).repartitionById(
            n_partitions, partition_col
        )
        return partitioned_df.select(*quote_names(df.columns)).sortWithinPartitions(
            *self._keys
        )

    def _cuts(self, n_partitions: int) -> list[tuple]:
        """Return the partition boundaries, each as a key plus a fractional offset into its rows."""
        sample_counts = Counter(self._sample)
        points = [(*key, i / n) for key, n in sample_counts.items() for i in range(n)]
        return [
            points[len(points) * i // n_partitions]
            for i in range(1, n_partitions)
            if points
        ]

    def _lot(self) -> Column:
        """Return a hash-based salt in [0, 1) that is independent of row order within a partition."""
        return (
            F.shiftrightunsigned(F.xxhash64(self._version, F.spark_partition_id()), 11)
            / 2.0**53
        )
