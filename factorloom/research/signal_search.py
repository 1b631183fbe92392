"""Search financial statements for return predictors, with a multiple-testing correction.

Each amount yields four signals: its level or year-over-year change, scaled by total assets or by
market value. Signals are evaluated by monthly rank IC, and the p-values are adjusted to control the
false discovery rate (Benjamini and Hochberg, 1995).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import positive_or_null, snap_to_zero
from factorloom.operators.dedupe import keep_last
from factorloom.operators.groups import GroupStrategy
from factorloom.operators.reshape import join_all, to_long
from factorloom.research.monthly import STOCK_MONTH_KEY
from factorloom.research.scores import compute_information_coefficients
from factorloom.sources.schemas import (
    AMOUNT_TABLES,
    AMOUNT_COLUMNS,
    REPORT_KEY,
    STOCK_KEY,
)
from factorloom.sources.scratch import create_local_dataframe

MIN_MONTHS = 12

_MIN_SCORE_DISPERSION = 1e-9
_RESULT_SCHEMA = """measure string, form string, scale string, n_months bigint,
    mean_score double, t_stat double, p_value double, q_value double"""


def get_latest_amounts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the amounts from each report's latest version, without filling nulls.

    Each table is deduplicated before the join to avoid fan-out.
    """
    latest_dfs = (
        keep_last(df, REPORT_KEY, f"{table.name}_seq")
        for table, df in zip(AMOUNT_TABLES, dfs)
    )
    return join_all(latest_dfs, REPORT_KEY, "full").select(*REPORT_KEY, *AMOUNT_COLUMNS)


def build_accounting_signals(
    stock_months: DataFrame,
    intervals: DataFrame,
    amounts: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Build the non-null signals for each stock-month in long format, with ``next_ret``.

    Each month uses the report whose validity interval contains the month's last day.
    ``characteristic`` is the measure, form and scale, separated by spaces.
    """
    forward_returns = returns.select(
        *STOCK_KEY,
        F.add_months("month_start", -1).alias("month_start"),
        F.col("ret").alias("next_ret"),
    )
    month_end = F.last_day("month_start")
    is_expired = F.coalesce(F.col("valid_to") <= month_end, F.lit(False))
    prior_year = amounts.select(*REPORT_KEY, F.struct(*AMOUNT_COLUMNS)).toDF(
        *STOCK_KEY, "year_ago", "old"
    )
    current = amounts.withColumn("year_ago", F.add_months("period_end", -12))
    reports = current.join(prior_year, [*STOCK_KEY, "year_ago"], "left")
    joined = (
        stock_months.select(*STOCK_MONTH_KEY, "size")
        .join(forward_returns, STOCK_MONTH_KEY)
        .join(intervals.join(reports, REPORT_KEY), STOCK_KEY)
        .filter((F.col("valid_from") <= month_end) & ~is_expired)
    )
    signals = {
        f"{measure} {form} {scale}": (F.col(measure) - baseline)
        / positive_or_null(F.col(divisor))
        for measure in AMOUNT_COLUMNS
        for form, baseline in [("level", 0.0), ("change", F.col("old")[measure])]
        for scale, divisor in [("assets", "total_assets"), ("size", "size")]
    }
    id_cols = [*STOCK_MONTH_KEY, "next_ret"]
    long_df = to_long(
        joined.withColumns(signals),
        id_cols,
        list(signals),
        "characteristic",
        "raw_value",
    )
    return long_df.filter(F.isnotnull("raw_value"))


def evaluate_signals(signals: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Test whether each signal's mean monthly rank IC differs from zero.

    Signals with too few months or a near-constant IC are excluded.
    """
    ics_by_signal = compute_information_coefficients(signals, strategy).groupBy(
        "characteristic"
    )
    ic_stats = ics_by_signal.agg(
        F.count("rank_ic").alias("n"),
        snap_to_zero(F.avg("rank_ic")),
        F.stddev("rank_ic").alias("sd"),
    )
    # Safe to collect: there are at most four rows per amount column.
    eligible = ic_stats.filter(
        (F.col("n") >= MIN_MONTHS) & (F.col("sd") > _MIN_SCORE_DISPERSION)
    ).collect()
    tests = [
        (*name.split(), n, mean, mean * math.sqrt(n) / sd)
        for name, n, mean, sd in eligible
    ]
    p_values = [math.erfc(abs(test[-1]) / math.sqrt(2)) for test in tests]
    rows = [
        (*test, p, q) for test, p, q in zip(tests, p_values, adjust_p_values(p_values))
    ]
    return create_local_dataframe(signals.sparkSession, rows, _RESULT_SCHEMA)


def adjust_p_values(p_values: Sequence[float]) -> list[float]:
    """Return Benjamini-Hochberg adjusted p-values (q-values) in input order."""
    descending_order = np.argsort(p_values)[::-1]
    n_tests = len(p_values)
    scaled = np.array(p_values)[descending_order] * n_tests / np.arange(n_tests, 0, -1)
    return np.minimum.accumulate(scaled)[np.argsort(descending_order)].tolist()
