"""Ordered deduplication.

Both operators aggregate instead of ranking, so partial aggregation reduces rows before the shuffle
and a key with millions of versions causes no skew. Each column is aggregated separately to keep
the aggregate hash-based, so rows of a key that tie on ``order_by`` must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, preserving its null values."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, preserving its null values."""
    return _deduplicate(df, keys, order_by, F.max_by)


def last_value_aggs(columns: Sequence[str], order_by: str) -> list[Column]:
    """Return the aggregate expressions of ``keep_last``, for use alongside other aggregates."""
    return [F.max_by(name, order_by).alias(name) for name in columns]


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    aggs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs)
