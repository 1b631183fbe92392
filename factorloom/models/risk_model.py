"""Characteristic-based factor risk model.

Each day's returns are regressed on the previous month's rank scores. The slopes are that day's
factor returns. A stock's month-end risk is decomposed into common risk, from its exposures and the
trailing factor covariances, and specific risk, estimated from its trailing residuals.

The fit collects only per-date sums, so driver-side work is bounded by the number of dates.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import month_index
from factorloom.functions.numeric import dot_product, snap_to_zero
from factorloom.operators.regression import fit_ridge
from factorloom.operators.vectors import (
    columns_to_cells,
    register_pickle_by_value,
    sum_vectors,
)
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.monthly import (
    STOCK_MONTH_KEY,
    with_month,
    cogroup_by_stock_month,
)
from factorloom.sources.scratch import create_local_dataframe, materialize

register_pickle_by_value(__name__)

FACTORS = ["constant", *CHARACTERISTICS]

_ZERO_RISK_TOLERANCE = 1e-9
_DAILY_FIT_SCHEMA = (
    "trade_date date, slopes array<double>, first_month int, last_month int"
)
_COVARIANCE_SCHEMA = "month_start date, matrix array<array<double>>"


@dataclass(frozen=True)
class RiskSettings:
    """Ridge penalty, rolling window length in fitted dates, and minimum days per risk estimate."""

    penalty: float = 0.01
    window: int = 250
    min_days: int = 120


class RiskModel(NamedTuple):
    """Factor returns in wide format, monthly covariances in long format, and daily volatilities."""

    factor_returns: DataFrame
    covariances: DataFrame
    risks: DataFrame


def fit_risk_model(
    scores: DataFrame,
    returns: DataFrame,
    settings: RiskSettings = RiskSettings(),
    tasks: int | None = None,
) -> RiskModel:
    """Fit the risk model to monthly rank ``scores`` and daily ``returns``.

    ``scores`` must not contain nulls and is read more than once. Every stock-month gets a row, with
    null risks if it has fewer than ``min_days`` residuals. Returns and scores are cogrouped once,
    into ``tasks`` partitions, and reused for both the fit and the residuals.
    """
    spark = scores.sparkSession
    exposures = scores.withColumns(
        {"constant": F.lit(1.0), "month": month_index("month_start")}
    )
    valid_returns = with_month(
        returns.filter(F.isnotnull("ret")).select("stock_id", "trade_date", "ret")
    )
    next_month = F.add_months(F.trunc("month_start", "month"), 1).alias("month_start")
    cogrouped = cogroup_by_stock_month(
        exposures.select("stock_id", next_month, *FACTORS), valid_returns, tasks
    )
    stock_months = materialize(cogrouped).select("stock_id", "days", F.inline("rows"))
    observations = stock_months.select("stock_id", *FACTORS, F.inline("days"))
    daily_fits = _fit_factor_returns(observations, settings.penalty)
    months = sorted(
        row.month_start for row in scores.select("month_start").distinct().collect()
    )
    fits_df = create_local_dataframe(
        spark, _with_month_range(daily_fits, months, settings), _DAILY_FIT_SCHEMA
    )
    cov_df = create_local_dataframe(
        spark,
        _compute_monthly_covariances(daily_fits, months, settings),
        _COVARIANCE_SCHEMA,
    )

    x = F.array(*FACTORS)
    residual = F.col("ret") - dot_product(x, F.col("slopes"))
    specific_variances = _specific_variances(
        observations.join(F.broadcast(fits_df), "trade_date"), residual
    )
    common_variance = F.greatest(
        dot_product(x, F.transform("matrix", lambda row: dot_product(row, x))),
        F.lit(0.0),
    )

    def to_volatility(variance: Column) -> Column:
        return F.when(
            F.col("n_days") >= settings.min_days,
            snap_to_zero(F.sqrt(variance), _ZERO_RISK_TOLERANCE),
        )

    risks = (
        exposures.join(specific_variances, ["stock_id", "month"], "left")
        .join(F.broadcast(cov_df), "month_start")
        .withColumn("common", common_variance)
        .select(
            *STOCK_MONTH_KEY,
            F.coalesce("n_days", F.lit(0)).cast("int").alias("n_days"),
            to_volatility(F.col("common")).alias("common_sd"),
            to_volatility(F.col("specific")).alias("specific_sd"),
            to_volatility(F.col("common") + F.col("specific")).alias("total_sd"),
        )
    )
    factor_cols = (F.col("slopes")[i].alias(name) for i, name in enumerate(FACTORS))
    return RiskModel(
        fits_df.select("trade_date", *factor_cols), _unpivot_covariances(cov_df), risks
    )


def _month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _fit_factor_returns(
    observations: DataFrame, penalty: float
) -> dict[date, np.ndarray]:
    """Fit a ridge regression for each date with observations, in ascending date order."""
    width = len(FACTORS) + 1
    vectors = observations.sortWithinPartitions("trade_date").select(
        "*", columns_to_cells([*FACTORS, "ret"])
    )
    sums = sum_vectors(vectors, "trade_date", width, lambda day, terms: terms.T @ terms)
    return {
        day: fit_ridge(sums[day].reshape(width, width), penalty) for day in sorted(sums)
    }


def _with_month_range(
    daily_fits: dict[date, np.ndarray], months: Sequence[date], settings: RiskSettings
) -> list[tuple]:
    """Return each daily fit with the first and last month whose rolling window includes its date."""
    fit_months = [_month_index(day) for day in daily_fits]
    expiry_months = fit_months[settings.window :] + [
        _month_index(months[-1]) + 1 for _ in fit_months[: settings.window]
    ]
    return [
        (*fit, start, end - 1)
        for fit, start, end in zip(daily_fits.items(), fit_months, expiry_months)
    ]


def _compute_monthly_covariances(
    daily_fits: dict[date, np.ndarray], months: Sequence[date], settings: RiskSettings
) -> list[tuple[date, list | None]]:
    """Compute each month's sample covariance matrix; None if its window has fewer than two dates."""
    fit_months = [_month_index(day) for day in daily_fits]
    factor_returns = np.array(list(daily_fits.values()))
    rows = []
    for month in months:
        window = factor_returns[: bisect_right(fit_months, _month_index(month))][
            -settings.window :
        ]
        rows.append((month, np.cov(window.T).tolist() if len(window) > 1 else None))
    return rows


def _specific_variances(observations: DataFrame, residual: Column) -> DataFrame:
    """Compute the rolling count and sample variance of the residuals per stock and month.

    Days that belong to the same windows are pre-aggregated, so each month merges about two dozen
    partial aggregates instead of a year of daily rows. The partial aggregates are shuffled before
    they are exploded by month.
    """
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    stats = F.struct(
        F.count("*").alias("n"),
        F.avg(residual).alias("mean"),
        F.var_pop(residual).alias("spread"),
    )
    partials = (
        observations.filter(first_month <= last_month)
        .groupBy("stock_id", first_month, last_month)
        .agg(stats.alias("part"))
    )
    window_stats = (
        partials.repartition("stock_id")
        .withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .groupBy("stock_id", "month")
        .agg(
            F.sum("part.n").alias("n_days"),
            (F.sum(F.col("part.n") * F.col("part.mean")) / F.sum("part.n")).alias(
                "mean"
            ),
            F.collect_list("part").alias("parts"),
        )
    )
    mean_sq_deviations = F.transform(
        "parts", lambda p: p["spread"] + F.pow(p["mean"] - F.col("mean"), 2)
    )
    variance = F.try_divide(
        dot_product(F.col("parts.n"), mean_sq_deviations), F.col("n_days") - 1
    )
    return window_stats.select(
        "stock_id", "month", "n_days", variance.alias("specific")
    )


def _unpivot_covariances(cov_df: DataFrame) -> DataFrame:
    rows = cov_df.select("month_start", F.posexplode("matrix").alias("a", "row"))
    cells = rows.select(
        "month_start", "a", F.posexplode("row").alias("b", "covariance")
    )
    factor_names = (
        F.lit(FACTORS)[F.col(index_col)].alias(f"factor_{index_col}")
        for index_col in "ab"
    )
    return cells.select("month_start", *factor_names, "covariance")
