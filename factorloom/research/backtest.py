"""Daily backtest of the quintile portfolios, with weight drift and transaction costs.

Portfolios are rebalanced at every month end, so months are independent and can be computed in
parallel. Only the daily portfolio-level aggregates are then compounded sequentially.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorloom.functions.numeric import snap_to_zero
from factorloom.research.monthly import (
    STOCK_MONTH_KEY,
    with_month,
    cogroup_by_stock_month,
)
from factorloom.sources.scratch import materialize

PORTFOLIO_KEY = ["characteristic", "quintile"]
# Transaction cost as a fraction of the amount bought or sold.
TRANSACTION_COST = 0.001

_PORTFOLIO_MONTH_KEY = [*PORTFOLIO_KEY, "month_start"]
_ZERO_TOLERANCE = 1e-9


def backtest(
    constituents: DataFrame,
    returns: DataFrame,
    calendar: DataFrame,
    last_date: date,
    cost_rate: float = TRANSACTION_COST,
    tasks: int | None = None,
) -> DataFrame:
    """Compute returns, NAV and drawdown per portfolio for each trading day since inception.

    ``constituents`` are bought at month end, weighted by size, and held through the next month.
    Missing returns count as 0, a holding's loss is capped at 100%, and an empty portfolio earns 0.

    ``constituents`` and ``returns`` are scanned once. Holdings are split into ``tasks`` partitions.
    """
    purchases = (
        constituents.filter(F.col("size") > 0)
        .withColumn("month_start", F.add_months("month_start", 1))
        .filter(F.col("month_start") <= last_date)
        .select(*STOCK_MONTH_KEY, *PORTFOLIO_KEY, "size")
    )
    holdings = materialize(
        cogroup_by_stock_month(purchases, _month_to_date_growth(returns), tasks)
    )
    month_end_growth = F.coalesce(F.array_max("days")["after"], F.lit(1.0))
    month_end_holdings = holdings.select(
        *STOCK_MONTH_KEY, "rows", month_end_growth.alias("after")
    )
    positions = _positions(month_end_holdings)
    # One row per portfolio and month, so its size is bounded by the calendar.
    monthly_totals = materialize(
        positions.groupBy(*_PORTFOLIO_MONTH_KEY).agg(
            F.count("*").alias("n_bought"),
            F.sum("size").alias("bought"),
            F.sum("drifted").alias("left"),
        )
    )
    daily_pnl = (
        holdings.select("rows", F.inline(_with_previous_growth(F.col("days"))))
        .select("trade_date", "before", "after", F.inline("rows"))
        .groupBy(*PORTFOLIO_KEY, "trade_date")
        .agg(
            F.sum(F.col("size") * (F.col("after") - F.col("before"))).alias("gain"),
            F.count_if((F.col("after") == 0) & (F.col("before") > 0)).alias("n_ruined"),
        )
    )
    # Shuffle each stock once, before exploding by portfolio, so buys and sells net within a partition.
    turnover = _compute_turnover(
        _positions(month_end_holdings.repartition("stock_id")), monthly_totals
    )
    portfolio_days = (
        _expand_to_trading_days(monthly_totals, calendar, last_date)
        .join(daily_pnl, [*PORTFOLIO_KEY, "trade_date"], "left")
        .join(F.broadcast(monthly_totals), _PORTFOLIO_MONTH_KEY, "left")
        .join(F.broadcast(turnover), _PORTFOLIO_MONTH_KEY, "left")
        .fillna(0)
    )
    return _compound_returns(portfolio_days, cost_rate)


def _cumulative_window(partition_keys: list[str], end_offset: int) -> WindowSpec:
    date_window = Window.partitionBy(*partition_keys).orderBy("trade_date")
    return date_window.rowsBetween(Window.unboundedPreceding, end_offset)


def _month_to_date_growth(returns: DataFrame) -> DataFrame:
    """Compute each stock's month-to-date growth factor at the end of each day, as ``after``."""
    daily_growth = F.greatest(1 + F.col("ret"), F.lit(0.0))
    return with_month(returns.dropna(subset="ret")).select(
        *STOCK_MONTH_KEY,
        "trade_date",
        F.product(daily_growth)
        .over(_cumulative_window(STOCK_MONTH_KEY, 0))
        .alias("after"),
    )


def _with_previous_growth(days: Column) -> Column:
    """Sort a month's array of days and add the previous growth factor to each, as ``before``."""
    sorted_days = F.sort_array(days)
    previous_growth = F.slice(
        F.array_prepend(sorted_days["after"], 1.0), 1, F.size(days)
    )
    return F.arrays_zip(
        sorted_days["trade_date"].alias("trade_date"),
        previous_growth.alias("before"),
        sorted_days["after"].alias("after"),
    )


def _positions(month_end_holdings: DataFrame) -> DataFrame:
    """Explode to one row per stock, month and portfolio, adding its month-end ``drifted`` value."""
    positions = month_end_holdings.select(*STOCK_MONTH_KEY, "after", F.inline("rows"))
    return positions.withColumn("drifted", F.col("size") * F.col("after"))


def _compute_turnover(positions: DataFrame, monthly_totals: DataFrame) -> DataFrame:
    """Sum the absolute changes from drifted to target weights per portfolio and month."""
    buy_leg = F.col("month_start"), F.col("size") / F.col("bought")
    sell_leg = F.add_months("month_start", 1), -F.try_divide("drifted", "left")
    legs = positions.join(F.broadcast(monthly_totals), _PORTFOLIO_MONTH_KEY).select(
        *PORTFOLIO_KEY,
        "stock_id",
        F.stack(F.lit(2), *buy_leg, *sell_leg).alias("month_start", "change"),
    )
    net_changes = legs.groupBy(*_PORTFOLIO_MONTH_KEY, "stock_id").agg(
        F.abs(F.sum("change")).alias("change")
    )
    return net_changes.groupBy(*_PORTFOLIO_MONTH_KEY).agg(
        F.sum("change").alias("turnover")
    )


def _expand_to_trading_days(
    monthly_totals: DataFrame, calendar: DataFrame, last_date: date
) -> DataFrame:
    month_range = F.sequence(
        F.min("month_start"), F.lit(last_date), F.make_ym_interval(months=F.lit(1))
    )
    portfolio_ranges = monthly_totals.groupBy(*PORTFOLIO_KEY).agg(
        month_range.alias("months")
    )
    trading_days = with_month(
        calendar.select("trade_date").filter(F.col("trade_date") <= last_date)
    )
    portfolio_months = portfolio_ranges.select(
        *PORTFOLIO_KEY, F.explode("months").alias("month_start")
    )
    return portfolio_months.join(F.broadcast(trading_days), "month_start")


def _compound_returns(portfolio_days: DataFrame, cost_rate: float) -> DataFrame:
    prior_days = _cumulative_window(_PORTFOLIO_MONTH_KEY, -1)
    since_inception = _cumulative_window(PORTFOLIO_KEY, 0)
    opening_value = F.col("bought") + F.coalesce(
        F.sum("gain").over(prior_days), F.lit(0.0)
    )
    # Detect a total loss by counting positions, since a floating-point sum of gains is inexact.
    n_active = F.col("n_bought") - F.coalesce(
        F.sum("n_ruined").over(prior_days), F.lit(0)
    )
    return_override = F.when(n_active == 0, 0.0).when(
        n_active == F.col("n_ruined"), -1.0
    )
    compounded = (
        portfolio_days.withColumn(
            "gross_ret", return_override.otherwise(F.try_divide("gain", opening_value))
        )
        .withColumn(
            "traded",
            F.when(F.count("*").over(prior_days) == 0, F.col("turnover")).otherwise(
                0.0
            ),
        )
        .withColumn(
            "net_ret", (1 - cost_rate * F.col("traded")) * (1 + F.col("gross_ret")) - 1
        )
        .withColumn("nav", F.product(1 + F.col("net_ret")).over(since_inception))
        .withColumn(
            "drawdown",
            1
            - F.col("nav") / F.greatest(F.max("nav").over(since_inception), F.lit(1.0)),
        )
    )
    metric_names = ["gross_ret", "traded", "net_ret", "nav", "drawdown"]
    metrics = (
        snap_to_zero(F.col(name), _ZERO_TOLERANCE).alias(name) for name in metric_names
    )
    return compounded.select(*PORTFOLIO_KEY, "trade_date", *metrics)
