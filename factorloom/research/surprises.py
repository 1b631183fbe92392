"""Earnings surprises and earnings response coefficients by size group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import month_index, month_start
from factorloom.operators.axis import slot_lag
from factorloom.operators.groups import GroupStrategy
from factorloom.operators.regression import fit_least_squares
from factorloom.operators.reshape import to_long
from factorloom.research.factors import assign_tail_group
from factorloom.research.monthly import STOCK_MONTH_KEY
from factorloom.sources.schemas import REPORT_KEY, STOCK_KEY

CAR_COLUMNS = ["car_before", "car_event", "car_after"]
MIN_EVENTS = 3
# Minimum observations and lookback window for the standard deviation of past profit changes.
MIN_CHANGES, HISTORY_QUARTERS = 4, 8
# A standard deviation of at most one currency unit is treated as rounding noise.
_MIN_STDDEV = 1.0


def compute_earnings_surprises(profits: DataFrame) -> DataFrame:
    """Compute standardized unexpected earnings (SUE) for each stock and quarter.

    SUE is the year-over-year profit change divided by the standard deviation of prior changes.
    """
    yoy_change = F.col("quarter_profit") - slot_lag(
        "quarter_profit", STOCK_KEY, "month_no", 12
    )
    lookback_window = (
        Window.partitionBy(*STOCK_KEY)
        .orderBy("month_no")
        .rangeBetween(-3 * HISTORY_QUARTERS, -3)
    )
    has_min_history = F.count("change").over(lookback_window) >= MIN_CHANGES
    return (
        profits.withColumn("month_no", month_index("period_end"))
        .withColumn("change", yoy_change)
        .withColumn(
            "deviation",
            F.when(has_min_history, F.stddev_samp("change").over(lookback_window)),
        )
        .filter(F.isnotnull("change") & (F.col("deviation") > _MIN_STDDEV))
        .select(*REPORT_KEY, F.try_divide("change", "deviation").alias("surprise"))
    )


def estimate_price_responses(
    surprises: DataFrame,
    events: DataFrame,
    monthly_sizes: DataFrame,
    strategy: GroupStrategy,
) -> DataFrame:
    """Regress abnormal returns on earnings surprises for each size group and event window.

    Size groups are assigned as of the month before the report's effective date.
    """
    valid_sizes = monthly_sizes.filter(F.col("size") > 0).select(
        *STOCK_MONTH_KEY, "size"
    )
    size_groups = strategy.rank(
        valid_sizes, ["month_start"], "size", "stock_id"
    ).select(*STOCK_MONTH_KEY, assign_tail_group("small", "big").alias("size_group"))
    joined = (
        events.join(surprises, REPORT_KEY)
        .withColumn("month_start", F.add_months(month_start("effective_date"), -1))
        .join(size_groups, STOCK_MONTH_KEY)
    )
    long_df = to_long(
        joined, ["size_group", "surprise"], CAR_COLUMNS, "measure", "response"
    )
    fits = fit_least_squares(
        long_df, ["size_group", "measure"], "response", ["surprise"]
    )
    return fits.filter(F.col("n") >= MIN_EVENTS).select(
        "size_group",
        "measure",
        F.col("n").alias("n_events"),
        "intercept",
        F.col("slope_surprise").alias("slope"),
        "r_squared",
    )
