"""Ordered operations on groups whose size grows with the data.

A window processes each group in a single task. That is the cheapest plan for moderately sized
groups, but a bottleneck when the data is skewed. Jobs therefore measure their largest group, call
``choose_group_strategy``, and are written against the ``GroupStrategy`` interface.
Both strategies return the same rows. Key columns must not be null.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.operators.reshape import join_all, to_long, to_wide, union_all
from factorloom.sources.scratch import materialize

OuterJoinType = Literal["left", "full"]

_BLOCK_COL = "_block"
_log = logging.getLogger(__name__)


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the last non-null value in the group, with no lookback limit.

    Uses a plain window, so it suits groups of bounded size, such as one row per date.
    """
    window = _cumulative_window(keys, order_by)
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


class GroupStrategy(ABC):
    """Interface for joining, numbering, forward-filling, aggregating and ranking by group."""

    @abstractmethod
    def join(
        self, dfs: Sequence[DataFrame], keys: Sequence[str], how: OuterJoinType
    ) -> DataFrame:
        """Outer-join DataFrames from left to right. Duplicate keys in any input multiply rows."""

    @abstractmethod
    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        """Add the group's running total of ``value``, including the current row, as ``name``."""

    @abstractmethod
    def fill(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        """Forward-fill nulls within each group, with no lookback limit."""

    @abstractmethod
    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add each group's aggregates to its rows. Each must be a bare aggregate function."""

    @abstractmethod
    def rank(
        self, df: DataFrame, keys: Sequence[str], value: str, tie_break: str
    ) -> DataFrame:
        """Add ``position``, ascending by ``value`` then ``tie_break``, and the group size ``n``."""

    @abstractmethod
    def mean_rank(
        self, df: DataFrame, keys: Sequence[str], value: str, tie_break: str
    ) -> DataFrame:
        """Like ``rank``, but add ``mean_rank``, averaged over ties. Tie order is unspecified."""

    @abstractmethod
    def rank_shares(
        self,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        tie_break: str,
        spare: int = 0,
    ) -> DataFrame:
        """Replace each of ``columns`` with its percentile rank, ``mean_rank / (n + spare)``.

        ``n`` counts the column's non-null values in the group, and nulls stay null. ``tie_break``
        must be unique within a group.
        """

    def number(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
    ) -> DataFrame:
        """Add the 1-based row number within each group, in ascending order, as ``name``."""
        return self.accumulate(df, keys, order_by, F.lit(1), name)


class WholeGroups(GroupStrategy):
    """Uses plain windows, so consecutive steps share one shuffle and usually one sort."""

    def join(
        self, dfs: Sequence[DataFrame], keys: Sequence[str], how: OuterJoinType
    ) -> DataFrame:
        return join_all(dfs, keys, how)

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        return df.withColumn(
            name, F.sum(value).over(_cumulative_window(keys, order_by))
        )

    def fill(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        return forward_fill(df, keys, order_by, columns)

    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def rank(
        self, df: DataFrame, keys: Sequence[str], value: str, tie_break: str
    ) -> DataFrame:
        return df.withColumns(
            self._positions(Window.partitionBy(*keys).orderBy(value, tie_break))
        )

    def mean_rank(
        self, df: DataFrame, keys: Sequence[str], value: str, tie_break: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(value)
        min_rank = F.rank().over(window)
        max_rank = F.count("*").over(window)
        return df.withColumns(
            {**self._positions(window), "mean_rank": (min_rank + max_rank) / 2}
        )

    def rank_shares(
        self,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        tie_break: str,
        spare: int = 0,
    ) -> DataFrame:
        # Windows would sort all rows once per column, which takes several times as long.
        def rank_group(group: pa.Table) -> pa.Table:
            for name in columns:
                values = group[name].to_numpy()
                null_mask = np.isnan(values)
                ordered = np.sort(values[~null_mask])
                left, right = (
                    ordered.searchsorted(values, side) for side in ("left", "right")
                )
                pct_ranks = (left + right + 1) / 2 / max(len(ordered) + spare, 1)
                col_index = group.schema.get_field_index(name)
                group = group.set_column(
                    col_index, name, pa.array(pct_ranks, mask=null_mask)
                )
            return group

        return df.groupBy(key).applyInArrow(rank_group, df.schema.toNullable())

    @staticmethod
    def _positions(window: WindowSpec) -> dict[str, Column]:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position = F.row_number().over(window).cast("bigint")
        return {"position": position, "n": F.count("*").over(full_window)}


class SplitGroups(GroupStrategy):
    """Range-partitions groups into blocks, so that no task has to process a whole group.

    Windows run within each block. One summary row per block then carries over the state from the
    preceding blocks.
    """

    def join(
        self, dfs: Sequence[DataFrame], keys: Sequence[str], how: OuterJoinType
    ) -> DataFrame:
        # Adaptive query execution (AQE) can split a skewed key on either side of an inner join,
        # but not of an outer join, so the unmatched rows are added separately.
        def anti_join(df: DataFrame, other: DataFrame) -> DataFrame:
            return df.join(
                materialize(other.select(*keys).distinct()), list(keys), "left_anti"
            )

        def outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
            parts = [left.join(right, list(keys)), anti_join(left, right)]
            if how == "full":
                parts.append(anti_join(right, left))
            return materialize(union_all(parts))

        return reduce(outer_join, dfs)

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        value: Column,
        name: str,
    ) -> DataFrame:
        block_keys = [*keys, _BLOCK_COL]
        partitioned = self._in_blocks(df, keys, order_by)
        totals = partitioned.groupBy(*block_keys).agg(F.sum(value).alias("_total"))
        offsets = totals.select(
            *block_keys, F.sum("_total").over(self._earlier(keys)).alias("_offset")
        )
        total = F.coalesce("_offset", F.lit(0)) + F.sum(value).over(
            _cumulative_window(block_keys, order_by)
        )
        return partitioned.join(offsets, block_keys).select(
            *df.columns, total.alias(name)
        )

    def fill(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        block_keys = [*keys, _BLOCK_COL]
        partitioned = self._in_blocks(df, keys, order_by)
        sort_key = F.struct(*order_by)
        last_values = partitioned.groupBy(*block_keys).agg(
            *(
                F.max_by(c, F.when(F.col(c).isNotNull(), sort_key)).alias(c)
                for c in columns
            )
        )
        prev_blocks = self._earlier(keys)
        prev_values = [
            F.last(c, ignorenulls=True).over(prev_blocks).alias(c) for c in columns
        ]
        carryover = last_values.select(
            *block_keys, F.struct(*prev_values).alias("_opening")
        )
        block_filled = forward_fill(
            partitioned.join(carryover, block_keys), block_keys, order_by, columns
        )
        filled = block_filled.withColumns(
            {c: F.coalesce(c, f"_opening.{c}") for c in columns}
        )
        return filled.select(*df.columns)

    def attach(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        materialized = materialize(df)
        aliased_aggs = [agg.alias(name) for name, agg in aggregates.items()]
        # AQE splits a skewed key only if both sides of the join come directly from a shuffle.
        summary = materialize(materialized.groupBy(*keys).agg(*aliased_aggs))
        return materialized.join(summary, list(keys), "left").select(
            *df.columns, *aggregates
        )

    def rank(
        self, df: DataFrame, keys: Sequence[str], value: str, tie_break: str
    ) -> DataFrame:
        numbered = self.number(df, keys, [value, tie_break], "position")
        return self.attach(numbered, keys, n=F.count("*"))

    def mean_rank(
        self, df: DataFrame, keys: Sequence[str], value: str, tie_break: str
    ) -> DataFrame:
        ranked = self.rank(df, keys, value, tie_break)
        return self.attach(ranked, [*keys, value], mean_rank=F.avg("position"))

    def rank_shares(
        self,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        tie_break: str,
        spare: int = 0,
    ) -> DataFrame:
        ids = [name for name in df.columns if name not in columns]
        long = to_long(df, ids, columns, "name", "value").withColumn(
            "known", F.isnotnull("value")
        )
        pct_rank = F.when(F.col("known"), F.col("mean_rank") / (F.col("n") + spare))
        ranked = self.mean_rank(long, [key, "name", "known"], "value", tie_break)
        labels = {name: name for name in columns}
        wide = to_wide(
            ranked.withColumn("share", pct_rank), ids, "name", "share", labels
        )
        return wide.select(*df.columns)

    @staticmethod
    def _in_blocks(
        df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize to give retried tasks the same partitions.
        partitioned = df.repartitionByRange(*keys, *order_by)
        return materialize(partitioned.withColumn(_BLOCK_COL, F.spark_partition_id()))

    @staticmethod
    def _earlier(keys: Sequence[str]) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(_BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def choose_group_strategy(
    largest_group_rows: float, max_group_rows: int
) -> GroupStrategy:
    """Return the cheapest strategy that gives no task a group larger than ``max_group_rows``."""
    if largest_group_rows <= max_group_rows:
        return WholeGroups()
    _log.info("splitting groups of up to %d rows into blocks", largest_group_rows)
    return SplitGroups()
