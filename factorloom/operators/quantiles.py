"""Percentiles that never gather a group's values in one place, as ``percentile`` does."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite_or_null
from factorloom.operators.groups import GroupStrategy, choose_group_strategy
from factorloom.sources.scratch import broadcast_if_small

_BRACKET_SKETCH_SIZE = 2_048
# The share of the rows on either side of the median that a bracket spans: five times the error.
_BRACKET_MARGIN = 0.007
_MAX_BROADCAST_BRACKETS = 100_000


def with_percentiles(
    ranked: DataFrame,
    groups: GroupStrategy,
    keys: Sequence[str],
    value: str,
    **levels: float,
) -> DataFrame:
    """Add the group's exact, linearly interpolated percentiles to the rows of ``Groups.rank``."""
    position = F.col("position")
    neighbours, percentiles = {}, {}
    for name, level in levels.items():
        place = 1 + level * (F.col("n") - 1)
        neighbours[f"_below_{name}"] = F.max(
            F.when(position == F.floor(place), F.col(value))
        )
        neighbours[f"_above_{name}"] = F.max(
            F.when(position == F.ceil(place), F.col(value))
        )
        below = F.col(f"_below_{name}")
        above = F.col(f"_above_{name}")
        percentiles[name] = below + (place - F.floor(place)) * (above - below)
    return (
        groups.attach(ranked, keys, **neighbours)
        .withColumns(percentiles)
        .drop(*neighbours)
    )


def sketch_percentiles(value: str, levels: Sequence[float], sketch_size: int) -> Column:
    """Aggregate: an array of estimated percentiles; null if there are no values.

    Each estimate is one of the values. It is exact up to ``sketch_size`` values; beyond that its
    rank is off by less than ``3 / sketch_size`` of the rows with 99 percent confidence. The KLL
    sketch is several times faster than ``percentile_approx``, which buffers boxed values.
    """
    sketch = F.kll_sketch_agg_double(value, sketch_size)
    return F.when(
        F.count(value) > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(list(levels))),
    )


def exact_medians(
    wide: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label: str,
    max_group_rows: int,
) -> DataFrame:
    """Per group and column with values, all finite, their exact ``median``. Reads ``wide`` twice.

    A sketch first brackets the median. The second pass only counts what lies outside the bracket,
    so that just the values inside it, under two percent, are shuffled and sorted.
    """
    levels = [0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN]
    bounds = F.array(
        *(sketch_percentiles(name, levels, _BRACKET_SKETCH_SIZE) for name in columns)
    )
    sketched = wide.groupBy(*keys).agg(
        F.count("*").alias("rows"), bounds.alias("bounds")
    )
    brackets = broadcast_if_small(sketched, _MAX_BROADCAST_BRACKETS // len(columns))
    largest = brackets.agg(F.max("rows")).first()[0] or 0

    group = [*keys, "i"]
    value = F.col("value")
    bracket = F.col("bounds")[F.col("i")]
    outside = F.when(value < bracket[0], -math.inf).when(value > bracket[1], math.inf)
    tallies = (
        wide.join(brackets, list(keys))
        .select(*keys, "bounds", F.posexplode(F.array(*columns)).alias("i", "value"))
        .filter(value.isNotNull())
        .groupBy(*group, outside.otherwise(value).alias("value"))
        .count()
    )
    groups = choose_group_strategy(largest * 3 * _BRACKET_MARGIN, max_group_rows)
    counted = groups.accumulate(tallies, group, ["value"], F.col("count"), "position")
    lower = F.min(F.when(2 * F.col("position") >= F.col("n"), value))
    upper = F.min(F.when(2 * F.col("position") > F.col("n"), value))
    median = F.coalesce(
        finite_or_null((lower + upper) / 2), F.raise_error("a median left its bracket")
    )
    return (
        groups.attach(counted, group, n=F.sum("count"))
        .groupBy(*group)
        .agg(median.alias("median"))
        .select(*keys, F.lit(list(columns))[F.col("i")].alias(label), "median")
    )
