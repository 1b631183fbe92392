"""Hash-partition a large table once, so that each entity's rows are co-located for later steps.

Aggregations, joins and windows by entity then share one shuffle of the input rows, before any
columns are added. The bucket count scales with the row count, so each task can sort in memory.
The few skewed (``busy``) keys that would overflow a bucket are recorded for a skew-aware plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 200_000
# Smaller partitions do not justify the overhead of a separate task.
_MIN_TASK_ROWS = 20_000


def choose_num_partitions(
    df: DataFrame, n_rows: int, rows_per_partition: int = BUCKET_ROWS
) -> int:
    """Choose enough partitions to stay within ``rows_per_partition`` and, if worthwhile, use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / rows_per_partition), min(cores, n_rows // _MIN_TASK_ROWS), 2
    )


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning on ``key`` into ``n`` buckets; ``busy`` lists the skewed keys that don't fit.

    Rows with a null key belong to no entity and are treated as skewed.
    """

    key: str
    n: int
    busy: tuple = ()

    @classmethod
    def measure(cls, df: DataFrame, key: str, max_rows: int) -> Buckets:
        """Count rows per key. A key is skewed if it exceeds the mean bucket size or ``max_rows``."""
        size, is_null_key = F.col("size"), F.isnull("key")
        key_counts = df.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("size"))
        candidate_expr = F.when(
            is_null_key | (size > min(_MIN_TASK_ROWS, max_rows)),
            F.struct("key", "size"),
        )
        n_rows, skew_candidates = key_counts.agg(
            F.sum(size), F.collect_list(candidate_expr)
        ).first()
        n_buckets = choose_num_partitions(df, n_rows or 0)
        threshold = min((n_rows or 0) / n_buckets, max_rows)
        return cls(
            key,
            n_buckets,
            tuple(
                value
                for value, count in skew_candidates
                if value is None or count > threshold
            ),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into the buckets. A union of such DataFrames keeps the partitioning."""
        return df.repartition(self.n, self.key)

    def quiet_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with non-skewed keys."""
        return df.filter(~self._is_busy()) if self.busy else df

    def busy_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with skewed or null keys."""
        return df.filter(self._is_busy())

    def _is_busy(self) -> Column:
        skewed_keys = sorted(value for value in self.busy if value is not None)
        return F.isnull(self.key) | F.col(self.key).isin(skewed_keys)
