"""Iterative outlier removal (sigma clipping), with multiple iterations per pass over the data.

Trimming only removes values from the two tails of a group. Each pass therefore collects the tail
values, summarizes the *core* between them by its moments, and trims that summary until it
converges. A group needs another pass only if its clipping bounds exclude part of its core.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.groups import GroupStrategy
from factorloom.operators.reshape import union_all
from factorloom.operators.vectors import register_pickle_by_value
from factorloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_TRIM_RESULT_FIELDS = {
    "stable": "boolean",
    "removals": "int",
    "n_kept": "bigint",
    "kept_mean": "double",
    "kept_min": "double",
    "kept_max": "double",
}


def trim_outliers(
    df: DataFrame,
    strategy: GroupStrategy,
    keys: Sequence[str],
    value_col: str,
    tie_break_col: str,
    sigmas: float = 3.0,
    tail_rows: int = 2_000,
) -> DataFrame:
    """Remove values over ``sigmas`` standard deviations from their group's mean until convergence.

    Returns ``n_values``, ``n_kept``, ``n_rounds`` (iterations that removed values), ``kept_mean``,
    ``kept_min`` and ``kept_max`` per group. ``tail_rows`` affects only the number of passes, not
    the result.
    """
    values = df.select(*keys, value_col, tie_break_col)
    remaining = values.withColumns({"n_values": F.lit(0), "n_rounds": F.lit(0)})
    converged = []
    while True:
        ranked = strategy.rank(remaining, keys, value_col, tie_break_col)
        results = materialize(
            _trim_summaries(ranked, keys, value_col, sigmas, tail_rows)
        )
        converged.append(results.where(F.col("stable")))
        unconverged = results.where(~F.col("stable"))
        if unconverged.isEmpty():
            columns = [
                "n_values",
                "n_kept",
                "n_rounds",
                "kept_mean",
                "kept_min",
                "kept_max",
            ]
            return union_all(converged).select(*keys, *columns)
        remaining = (
            values.join(unconverged, list(keys))
            .where(F.col(value_col).between(F.col("kept_min"), F.col("kept_max")))
            .select(*values.columns, "n_values", "n_rounds")
        )


def _trim_summaries(
    ranked: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    tail_rows: int,
) -> DataFrame:
    in_core = F.col("position").between(tail_rows + 1, F.col("n") - tail_rows)
    core_value = F.when(in_core, F.col(value_col))
    summaries = ranked.groupBy(*keys).agg(
        F.greatest(F.max("n_values"), F.count("*")).alias("n_values"),
        F.max("n_rounds").alias("n_rounds"),
        F.sort_array(F.collect_list(F.when(~in_core, F.col(value_col)))).alias("tails"),
        F.array(
            *(f(core_value) for f in (F.count, F.avg, F.var_pop, F.min, F.max))
        ).alias("core"),
    )

    def trim_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _trim_summary(*parts, sigmas)
                for parts in zip(batch.pop("tails"), batch.pop("core"))
            ]
            yield batch.join(
                pd.DataFrame(rows, columns=list(_TRIM_RESULT_FIELDS), index=batch.index)
            )

    base_ddl = summaries.drop("tails", "core").schema.toDDL()
    schema = ", ".join(
        [base_ddl, *(f"{name} {dtype}" for name, dtype in _TRIM_RESULT_FIELDS.items())]
    )
    results = summaries.mapInPandas(trim_batches, schema)
    return results.withColumn("n_rounds", F.col("n_rounds") + F.col("removals"))


def _trim_summary(tails: np.ndarray, core_stats: np.ndarray, sigmas: float) -> tuple:
    """Trim one group's summary. If unconverged, the last two fields bound the remaining values."""
    core_n, core_mean, core_variance = np.nan_to_num(core_stats[:3])
    core_bounds = core_stats[3:] if core_n else core_stats[:0]
    n_rounds = 0
    while True:
        n = len(tails) + int(core_n)
        mean = (tails.sum() + core_n * core_mean) / n
        known_values = np.append(tails, core_bounds)
        min_value = known_values.min()
        max_value = known_values.max()
        if min_value == max_value:
            return True, n_rounds, n, min_value, min_value, max_value
        sum_sq = ((tails - mean) ** 2).sum() + core_n * (
            core_variance + (core_mean - mean) ** 2
        )
        max_deviation = sigmas * np.sqrt(sum_sq / (n - 1))
        lower = mean - max_deviation
        upper = mean + max_deviation
        if not (min_value < lower or max_value > upper):
            return True, n_rounds, n, mean, min_value, max_value
        n_rounds += 1
        if ((core_bounds < lower) | (core_bounds > upper)).any():
            return (
                False,
                n_rounds,
                n,
                mean,
                max(min_value, lower),
                min(max_value, upper),
            )
        tails = tails[(tails >= lower) & (tails <= upper)]
