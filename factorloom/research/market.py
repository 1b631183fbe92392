"""Daily market returns, rolling betas and event-study abnormal returns.

The market series has one row per trading day, so it is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.config import Frame, PanelConfig
from factorloom.functions import formulas
from factorloom.functions.numeric import positive_or_null, snap_to_zero, weighted_mean
from factorloom.operators.rolling import Rolling
from factorloom.plans.calendar import with_effective_date
from factorloom.sources.schemas import REPORT_KEY, STOCK_KEY, STOCK_DAY_KEY

# Trading days in the event window on either side of an announcement.
EVENT_DAYS = 20


def daily_returns(stock_days: DataFrame) -> DataFrame:
    """Select each stock-day's mean ``ret`` and ``float_cap_k``, and its latest size and total cap."""
    return stock_days.select(
        *STOCK_DAY_KEY,
        snap_to_zero(F.col("day_ret")).alias("ret"),
        F.col("day_float_cap_k").alias("float_cap_k"),
        formulas.size().alias("size"),
        "total_cap_k",
    )


def market_series(returns: DataFrame) -> DataFrame:
    """Compute the equal-weighted and float-cap-weighted market returns per date.

    Weights use the last positive float cap before each day, since its own cap includes its return.
    """
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("trade_date")
    prior_days = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.last(positive_or_null(F.col("float_cap_k")), ignorenulls=True).over(
        prior_days
    )
    return (
        returns.withColumn("weight", weight)
        .filter(F.isnotnull("ret"))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("n_stocks"),
            snap_to_zero(F.avg("ret")).alias("equal_ret"),
            snap_to_zero(weighted_mean(F.col("ret"), F.col("weight"))).alias(
                "weighted_ret"
            ),
        )
    )


def rolling_betas(returns: DataFrame, market: DataFrame, frame: Frame) -> DataFrame:
    """Estimate the market beta for each stock-day over the trailing window ``frame``."""
    indexed_market = market.withColumn(
        "slot", F.row_number().over(Window.orderBy("trade_date"))
    )
    has_both_returns = F.isnotnull("ret") & F.isnotnull("weighted_ret")
    pairs = returns.join(F.broadcast(indexed_market), "trade_date", "left").select(
        *STOCK_DAY_KEY,
        "slot",
        F.when(has_both_returns, F.col("weighted_ret")).alias("x"),
        F.when(has_both_returns, F.col("ret")).alias("y"),
    )

    # Market variance is zero unless the market return changes between two pairs within the frame.
    x, y, slot = F.col("x"), F.col("y"), F.col("slot")
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("slot")
    prior_days = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_x = F.last(x, ignorenulls=True).over(prior_days)
    previous_slot = F.max(F.when(x.isNotNull(), slot)).over(prior_days)
    last_change_start = F.max("moved_from").over(
        stock_window.rangeBetween(Window.unboundedPreceding, -frame.skip)
    )

    rolling = Rolling(STOCK_KEY, "slot", frame)
    moments = pairs.withColumn(
        "moved_from", F.when(x != previous_x, previous_slot)
    ).select(
        *STOCK_DAY_KEY,
        rolling.count(x).cast("int").alias("n_pairs"),
        (last_change_start >= slot - frame.reach).alias("market_moved"),
        *(
            rolling.mean(expr).alias(name)
            for name, expr in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()
        ),
    )
    beta = F.when(
        F.col("market_moved"), F.try_divide(F.col("xy") - x * y, F.col("xx") - x * x)
    )
    return moments.select(*STOCK_DAY_KEY, "n_pairs", beta.alias("beta"))


def event_returns(
    announcements: DataFrame,
    returns: DataFrame,
    market: DataFrame,
    calendar: DataFrame,
    config: PanelConfig,
) -> DataFrame:
    """Compute cumulative abnormal returns before, on and after each dated report's effective date.

    The calendar is binned into blocks the length of an event window. A window overlaps at most two
    blocks, which turns the range join into an equi-join.
    """

    def to_block(day_no: Column) -> Column:
        return F.floor(day_no / (2 * EVENT_DAYS + 1))

    def sum_abnormal_returns(condition: Column) -> Column:
        return snap_to_zero(F.sum(F.when(condition, F.col("abnormal"))))

    day_numbers = calendar.select("trade_date", "day_no")
    event_no = F.col("event_no")
    overlapping_blocks = F.sequence(
        to_block(event_no - EVENT_DAYS), to_block(event_no + EVENT_DAYS)
    )
    events = (
        with_effective_date(announcements, calendar, "reported_date")
        .filter(
            F.col("effective_date").between(config.first_trade_date, config.last_date)
        )
        .join(
            F.broadcast(day_numbers.toDF("effective_date", "event_no")),
            "effective_date",
        )
        .withColumn("block", F.explode(overlapping_blocks))
    )
    benchmark = F.broadcast(market.join(F.broadcast(day_numbers), "trade_date"))
    abnormal_returns = returns.join(benchmark, "trade_date").withColumns(
        {
            "block": to_block(F.col("day_no")),
            "abnormal": F.col("ret") - F.col("equal_ret"),
        }
    )
    offset = F.col("day_no") - event_no
    in_window_return = F.when(F.abs(offset) <= EVENT_DAYS, F.col("abnormal"))
    return (
        events.join(abnormal_returns, [*STOCK_KEY, "block"], "left")
        .groupBy(*REPORT_KEY, "effective_date")
        .agg(
            F.count(in_window_return).cast("int").alias("n_days"),
            sum_abnormal_returns(offset.between(-EVENT_DAYS, -1)).alias("car_before"),
            sum_abnormal_returns(offset == 0).alias("car_event"),
            sum_abnormal_returns(offset.between(1, EVENT_DAYS)).alias("car_after"),
        )
    )
