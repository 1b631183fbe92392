"""Monthly aggregations: returns, month-end characteristics and the investable universe."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import month_start
from factorloom.functions.numeric import (
    compound_return,
    finite_or_null,
    snap_to_zero,
    round_to_decimals,
)
from factorloom.operators.dedupe import last_value_aggs
from factorloom.operators.groups import GroupStrategy
from factorloom.operators.reshape import union_all
from factorloom.plans.daily import CHARACTERISTICS, ROLLING
from factorloom.sources.schemas import STOCK_KEY

STOCK_MONTH_KEY = ["stock_id", "month_start"]

# These come from sums or differences; round them so floating-point error cannot affect ranks.
_COLUMNS_TO_ROUND = ["investment", *ROLLING]
_DECIMALS = 12
# Liquidity filter: maps each lookback window, in trading days, to the minimum days traded.
MIN_TRADED_DAYS_BY_WINDOW = {20: 15, 250: 120}
# Exclude the smallest stocks, which are priced as potential shell companies, not on fundamentals.
EXCLUDED_PERCENT = 30
# Each month's stocks are hashed into buckets, with one bucket per this many tasks.
_TASKS_PER_STOCK_BUCKET = 32


def prepare_for_ranking(panel: DataFrame) -> DataFrame:
    """Set non-finite characteristics to null and round off floating-point error to preserve ties."""
    finite_panel = panel.withColumns(
        {name: finite_or_null(F.col(name)) for name in CHARACTERISTICS}
    )
    return finite_panel.withColumns(
        {name: round_to_decimals(F.col(name), _DECIMALS) for name in _COLUMNS_TO_ROUND}
    )


def next_month_value(value_col: str, partition_keys: Sequence[str]) -> Column:
    """Return each key's value in the next calendar month, or null if that month has no row."""
    window = Window.partitionBy(*partition_keys).orderBy("month_start")
    has_next_month = F.lead("month_start").over(window) == F.add_months(
        "month_start", 1
    )
    return F.when(has_next_month, F.lead(value_col).over(window))


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``month_start`` of each ``trade_date``."""
    return df.withColumn("month_start", month_start("trade_date"))


def cogroup_by_stock_month(
    monthly_rows: DataFrame, daily_rows: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Collect both inputs into ``rows`` and ``days`` arrays per stock-month in ``monthly_rows``.

    The result has ``tasks`` partitions, each holding a bucket of stocks for only a few months. This
    makes partial aggregation by date effective; if partitioned by stock, every task would emit all
    dates. Daily rows already bucketed by stock are collected locally and shuffled only once.
    """
    tasks = tasks or monthly_rows.sparkSession.sparkContext.defaultParallelism

    def as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *STOCK_MONTH_KEY, F.struct(*df.drop(*STOCK_MONTH_KEY).columns).alias(name)
        )

    day_structs = as_struct(daily_rows.dropna(subset=STOCK_MONTH_KEY), "day")
    day_arrays = day_structs.groupBy(*STOCK_MONTH_KEY).agg(
        F.collect_list("day").alias("days")
    )
    stock_bucket = F.pmod(
        F.xxhash64("stock_id"), F.lit(math.ceil(tasks / _TASKS_PER_STOCK_BUCKET))
    )
    return (
        union_all([as_struct(monthly_rows, "row"), day_arrays])
        .withColumn("lane", stock_bucket)
        .repartition(tasks, "month_start", "lane")
        .groupBy(*STOCK_MONTH_KEY, "lane")
        .agg(
            F.collect_list("row").alias("rows"),
            F.flatten(F.collect_list("days")).alias("days"),
        )
        .filter(F.size("rows") > 0)
        .drop("lane")
    )


def compound_monthly_returns(stock_days: DataFrame) -> DataFrame:
    """Compound daily returns per stock and calendar month, omitting months without any."""
    daily_returns = with_month(stock_days).filter(F.isnotnull("day_ret"))
    return daily_returns.groupBy(*STOCK_MONTH_KEY).agg(
        F.count("*").cast("int").alias("n_days"),
        snap_to_zero(compound_return(F.col("day_ret"))).alias("ret"),
    )


def to_month_ends(latest_panel: DataFrame) -> DataFrame:
    """Return characteristics on each stock's last day of the month, with next month's return."""
    month_ends = (
        with_month(latest_panel)
        .groupBy(*STOCK_MONTH_KEY)
        .agg(
            *last_value_aggs(["trade_date", *CHARACTERISTICS], "trade_date"),
            snap_to_zero(compound_return(F.col("day_ret"))).alias("ret"),
        )
    )
    return (
        prepare_for_ranking(month_ends)
        .withColumn("next_ret", next_month_value("ret", STOCK_KEY))
        .drop("ret")
    )


def mark_investable(
    returns: DataFrame, calendar: DataFrame, group_strategy: GroupStrategy
) -> DataFrame:
    """Flag stock-months that pass the liquidity filter and are not among the smallest that do."""
    activity = _trading_activity(returns, calendar)
    is_eligible = F.coalesce(F.col("size") > 0, F.lit(False))
    for window_days, min_days in MIN_TRADED_DAYS_BY_WINDOW.items():
        is_eligible &= F.col(f"days_{window_days}") >= min_days
    flagged = activity.withColumn("eligible", is_eligible)
    ranked = group_strategy.rank(
        flagged, ["month_start", "eligible"], "size", "stock_id"
    )
    is_above_size_cutoff = 100 * F.col("position") > EXCLUDED_PERCENT * F.col("n")
    return ranked.select(
        *activity.columns,
        F.when(F.col("eligible"), F.col("position")).cast("int").alias("size_rank"),
        (F.col("eligible") & is_above_size_cutoff).alias("investable"),
    )


def _trading_activity(returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each stock-month's last size and the number of days traded in each lookback window.

    A month's traded days are encoded as a bitmask, with bit 0 as its last trading day. The one-year
    window then scans about a dozen monthly rows instead of hundreds of daily rows.
    """
    month_end_no = F.max("day_no").over(Window.partitionBy("month_start"))
    days_to_month_end = F.col("end_no") - F.col("day_no")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), days_to_month_end)
    monthly_masks = (
        returns.join(
            F.broadcast(with_month(calendar).withColumn("end_no", month_end_no)),
            "trade_date",
        )
        .groupBy(*STOCK_MONTH_KEY, "end_no")
        .agg(
            *last_value_aggs(["size"], "trade_date"),
            F.bit_or(day_bit).alias("mask"),
        )
    )

    def count_traded_days(window_days: int) -> Column:
        window = (
            Window.partitionBy(*STOCK_KEY)
            .orderBy("end_no")
            .rangeBetween(1 - window_days, 0)
        )
        # Only the oldest month in the window can have days outside the lookback period.
        days_in_window = F.least(
            window_days - F.col("end_no") + F.first("end_no").over(window), F.lit(31)
        )
        expired_mask = F.call_function(
            "shiftright", F.first("mask").over(window), days_in_window
        )
        total = F.sum(F.bit_count("mask")).over(window) - F.bit_count(expired_mask)
        return total.cast("int").alias(f"days_{window_days}")

    return monthly_masks.select(
        *STOCK_MONTH_KEY, "size", *map(count_traded_days, MIN_TRADED_DAYS_BY_WINDOW)
    )
