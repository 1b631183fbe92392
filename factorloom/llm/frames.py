"""Shared DataFrame helpers for corpus jobs: running totals and connected components."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.sources.scratch import materialize_with_size, stored

_ROWS_PER_TASK = 1_000_000
_BLOCKS_PER_TASK = 8
_MAX_BROADCAST_BYTES = 8 << 20


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


@dataclass(frozen=True)
class StepStore:
    """Materializes intermediate results in shared storage, scaling file count with row count.

    The session's shuffle partitions are sized for text data. The id and edge tables derived from
    it are far smaller and would otherwise produce thousands of small files in every pass.
    """

    tasks: int

    @classmethod
    def for_rows(
        cls, spark: SparkSession, rows: int, rows_per_task: int = _ROWS_PER_TASK
    ) -> StepStore:
        """Create a store sized for the given row count, with at least one task per core."""
        return cls(max(spark.sparkContext.defaultParallelism, rows // rows_per_task))

    @classmethod
    def sized_for(cls, df: DataFrame, rows_per_task: int = _ROWS_PER_TASK) -> StepStore:
        """Create a store sized for a materialized DataFrame. Triggers a count."""
        return cls.for_rows(df.sparkSession, df.count(), rows_per_task)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame and truncate its lineage."""
        return stored(df.coalesce(self.tasks))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow lookup table, adding a broadcast hint if it is at most 8 MB.

        Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
        """
        table, _, size_bytes = materialize_with_size(df.coalesce(self.tasks))
        return F.broadcast(table) if size_bytes <= _MAX_BROADCAST_BYTES else table

    def with_copies_apart(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a salt column ``copy``: the unique ``tie_break`` if ``key`` is duplicated, else null.

        Hashing both columns spreads out duplicate keys, while other rows hash by their key alone.
        """
        hashed = rows.withColumn("_key", F.xxhash64(key))
        duplicate_keys = self.lookup(
            hashed.groupBy("_key").count().filter(F.col("count") > 1)
        )
        salt = F.when(F.isnotnull("count"), F.col("tie_break")).alias("copy")
        return hashed.join(duplicate_keys, "_key", "left").select(*rows.columns, salt)

    def block_of(self, uniform_value: Column) -> Column:
        """Bucket values in [0, 1) into consecutive blocks, each a fraction of one task's rows."""
        return F.floor(uniform_value * (self.tasks * _BLOCKS_PER_TASK))

    def total_before(
        self,
        df: DataFrame,
        keys: Sequence[str],
        block_columns: Sequence[str],
        order: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        """Add column ``name``, the exclusive running sum of ``value`` within each ``keys`` group.

        Rows are ordered by ``block_columns`` and then ``order``. Groups can be any size, because
        windows run per block and are offset by the totals of the preceding blocks. ``df`` is read
        twice, and the key and block columns must not contain nulls.
        """
        block_keys = [*keys, *block_columns]
        block_totals = df.groupBy(*block_keys).agg(F.sum(value).alias("_total"))
        block_offset = _exclusive_running_sum(
            F.col("_total"), keys, block_columns
        ).alias("_begin")
        with_offsets = df.join(
            self.lookup(block_totals.select(*block_keys, block_offset)), block_keys
        )
        running_total = F.col("_begin") + _exclusive_running_sum(
            value, block_keys, order
        )
        return with_offsets.select(*df.columns, running_total.alias(name))


def _exclusive_running_sum(
    value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the ``(node, other)`` edge list.

    A root is the smallest node in its component. Each iteration makes a node's smallest neighbour
    its parent, reconnects its other smaller neighbours to that parent, and applies pointer jumping.
    Only min aggregations and joins are used, so the edges of high-degree nodes are combined map-side
    or split by adaptive query execution. ``links`` is read three times and should be materialized.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("root")
    edges = links.filter(F.col("node") != F.col("other")).select(*endpoints)
    step_store = StepStore.sized_for(edges)
    while True:
        parents = step_store.lookup(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        reparented_edges = (
            edges.join(parents, "node")
            .filter(F.col("root") != F.col("parent"))
            .select("root", "parent", F.lit(True))
            .distinct()
        )
        shortcut_edges = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "parent").alias("root"),
            F.isnotnull("grandparent").alias("moved"),
        )
        edges = step_store.store(shortcut_edges.union(reparented_edges))
        if edges.filter(F.col("moved")).isEmpty():
            return edges.drop("moved")
