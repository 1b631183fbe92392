"""Clean trade rows and aggregate them to stock-days.

The feed may deliver any number of versions per stock and date, and one hot key can account for a
large share of all rows. Skewed stocks are therefore pre-aggregated to *stock-days*, at most one row
per trading day, before any window runs. All other stocks fit in a task without pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.config import PanelConfig
from factorloom.functions import formulas
from factorloom.functions.names import quote_names
from factorloom.functions.numeric import finite_or_null, snap_to_zero
from factorloom.operators.axis import build_slot_axis
from factorloom.operators.buckets import Buckets
from factorloom.operators.dedupe import last_value_aggs
from factorloom.sources.schemas import DAILY_TRADES, STOCK_KEY, STOCK_DAY_KEY


def in_sample(config: PanelConfig) -> Column:
    """Return a ``trade_date`` filter for the sample years that supports predicate pushdown."""
    return F.col("trade_date").between(config.first_trade_date, config.last_date)


def clean_trades(
    trades: DataFrame, calendar: DataFrame, config: PanelConfig
) -> DataFrame:
    """Filter to trading days in the sample years and add ``year``, keeping duplicates."""
    trading_days = F.broadcast(calendar.select("trade_date"))
    valid_trades = trades.filter(in_sample(config)).join(
        trading_days, "trade_date", "left_semi"
    )
    return valid_trades.select(
        *quote_names(trades.columns), F.year("trade_date").alias("year")
    )


def _rolling_input_exprs() -> dict[str, Column]:
    """Return the row-level expressions whose daily means feed the rolling statistics."""
    return {
        "day_ret": finite_or_null(F.col("ret")),
        "day_turnover": finite_or_null(formulas.turnover_rate()),
        "day_impact": finite_or_null(formulas.price_impact()),
    }


def to_stock_days(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each stock-day to its latest values and ``day_*`` means across all versions."""
    return trades.groupBy(*STOCK_DAY_KEY).agg(
        *last_value_aggs(DAILY_TRADES.amounts, "received_at"),
        *(F.avg(expr).alias(name) for name, expr in _rolling_input_exprs().items()),
        F.avg("float_cap_k").alias("day_float_cap_k"),
        *extra_aggs,
    )


def stock_buckets(trades: DataFrame, config: PanelConfig) -> Buckets:
    """Compute the buckets used to partition trade rows by stock."""
    return Buckets.measure(trades, "stock_id", config.max_group_rows)


def to_bucketed_stock_days(
    trades: DataFrame, buckets: Buckets, *extra_aggs: Column
) -> DataFrame:
    """Return the result of ``to_stock_days``, bucketed for per-stock windows.

    Raw rows are narrower than partial aggregates, so only skewed stocks are pre-aggregated.
    """
    stock_days = to_stock_days(buckets.deal(buckets.quiet_rows(trades)), *extra_aggs)
    if not buckets.busy:
        return stock_days
    return stock_days.union(
        buckets.deal(to_stock_days(buckets.busy_rows(trades), *extra_aggs))
    )


def select_day_means(stock_days: DataFrame) -> DataFrame:
    """Select the key and the ``day_*`` columns that feed the rolling statistics."""
    return stock_days.select(*STOCK_DAY_KEY, *_rolling_input_exprs())


def with_day_means(trades: DataFrame) -> DataFrame:
    """Add the ``day_*`` means to one row per stock-day, leaving them null on the other rows.

    Rolling statistics then count each day once and give all of its rows the same result.
    """
    day_window = Window.partitionBy(*STOCK_DAY_KEY).orderBy("trade_date")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(day_window) == 1
    means = {
        name: F.when(is_first, F.avg(expr).over(full_window))
        for name, expr in _rolling_input_exprs().items()
    }
    return trades.withColumns(means)


def trade_axis(trades: DataFrame) -> DataFrame:
    """Build the slot axis for returns, turnover and price impact.

    Slots are derived from the trade rows, which each task partially aggregates by date. Using
    stock-days would require a second full shuffle.
    """
    return build_day_axis(trades.withColumns(_rolling_input_exprs()))


def build_day_axis(stock_days: DataFrame) -> DataFrame:
    """Build the same axis as ``trade_axis`` from already materialized stock-days."""
    return build_slot_axis(
        stock_days,
        "trade_date",
        ret_slot="day_ret",
        turnover_slot="day_turnover",
        impact_slot="day_impact",
    )


def average_versions(trades: DataFrame) -> DataFrame:
    """Average the versions of each stock-day, adding version counts and the range of returns."""
    means = trades.groupBy(*STOCK_DAY_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("received_at").alias("n_versions"),
        *(F.avg(name).alias(name) for name in DAILY_TRADES.amounts),
        F.min("ret").alias("ret_low"),
        F.max("ret").alias("ret_high"),
    )
    return means.withColumns(
        {name: snap_to_zero(F.col(name)) for name in DAILY_TRADES.amounts}
    )


def find_suspensions(stock_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each run of trading days that a stock missed between two days on which it traded."""
    date_window = Window.orderBy("trade_date")
    adjacent_days = calendar.withColumns(
        {
            "day_before": F.lag("trade_date").over(date_window),
            "day_after": F.lead("trade_date").over(date_window),
        }
    )
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("day_no")
    gaps = stock_days.join(F.broadcast(adjacent_days), "trade_date").select(
        *STOCK_KEY,
        F.lag("day_after").over(stock_window).alias("first_missed"),
        F.col("day_before").alias("last_missed"),
        (F.col("day_no") - F.lag("day_no").over(stock_window) - 1).alias("n_days"),
        F.col("trade_date").alias("resumed_on"),
    )
    return gaps.filter(F.col("n_days") > 0)
