"""Helpers for combining DataFrames and reshaping between long and wide formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_all(dfs: Iterable[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Join DataFrames from left to right on the same join keys. Duplicate keys multiply rows."""
    return reduce(lambda acc, df: acc.join(df, list(keys), how), dfs)


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and column, keeping null values.

    Unlike ``DataFrame.unpivot``, this preserves the input's partitioning, so the shuffle can happen
    before the row count grows.
    """
    structs = [
        F.struct(F.lit(c).alias(label_col), F.col(c).alias(value_col)) for c in columns
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def to_wide(
    df: DataFrame,
    ids: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[str, object],
) -> DataFrame:
    """Pivot to one row per ``ids``, with each label's mean ``value_col`` in its own column.

    ``columns`` maps the output column names to labels. Missing values are null.
    """
    label, value = F.col(label_col), F.col(value_col)
    aggs = [
        F.avg(F.when(label == key, value)).alias(name) for name, key in columns.items()
    ]
    return df.groupBy(*ids).agg(*aggs)


def densify(
    df: DataFrame, axis: DataFrame, entity: str, day: str, slot: str, value: str
) -> DataFrame:
    """Expand each entity with a non-null value to one row per axis slot, filling gaps with null.

    Each non-null row is exploded to cover the gap before it, and an entity's last row also covers
    the trailing gap. The dense grid is thus generated within each partition and never shuffled.
    """
    slots = materialize(axis.filter(F.col(slot).isNotNull()).select(day, slot))
    observed = df.filter(F.col(value).isNotNull()).join(F.broadcast(slots), day)
    window = Window.partitionBy(entity).orderBy(slot)
    last_slot = slots.select(F.max(slot)).scalar()
    slot_ranges = observed.select(
        entity,
        value,
        F.col(slot).alias("_own"),
        (F.lag(slot, default=0).over(window) + 1).alias("_from"),
        F.when(F.lead(slot).over(window).isNull(), last_slot)
        .otherwise(F.col(slot))
        .alias("_to"),
    )
    grid = slot_ranges.withColumn(slot, F.explode(F.sequence("_from", "_to")))
    slot_value = F.when(F.col(slot) == F.col("_own"), F.col(value))
    return grid.join(F.broadcast(slots), slot).select(
        entity, day, slot, slot_value.alias(value)
    )
