"""Build the daily panel from stock-days and effective reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.config import PanelConfig
from factorloom.functions import formulas
from factorloom.functions.names import quote_names
from factorloom.functions.numeric import snap_to_zero
from factorloom.operators.axis import with_slots
from factorloom.operators.balance import KeyProfile
from factorloom.operators.buckets import Buckets
from factorloom.operators.groups import forward_fill
from factorloom.operators.reshape import union_all
from factorloom.operators.rolling import Rolling
from factorloom.plans.reports import FORWARD_FILL_COLUMNS, REPORT_DATES
from factorloom.plans.trades import select_day_means, to_stock_days, with_day_means
from factorloom.sources.schemas import DAILY_TRADES, PANEL_KEY, STOCK_KEY, STOCK_DAY_KEY
from factorloom.sources.scratch import materialize

VALUATION = ["size", "ep", "bm", "cp"]
FUNDAMENTAL = ["roe", "investment", "accrual", "accrual_component", "noa"]
LIQUIDITY = ["illiquidity", "turnover"]
ROLLING = ["volatility", "volatility_max", "abnormal_turnover", "reversal"]
CHARACTERISTICS = [*VALUATION, *FUNDAMENTAL, *LIQUIDITY, *ROLLING]
# Columns that the panel adds to each trade row, in output order.
DERIVED = [*REPORT_DATES, *FORWARD_FILL_COLUMNS, *VALUATION, *LIQUIDITY, *ROLLING]


def with_report_values(
    days: DataFrame,
    reports: DataFrame,
    config: PanelConfig,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add the report values in effect on each stock-day, forward-filling each column separately.

    In default mode, a report is joined only if the stock has a row on its effective date and that
    date is in the report's fiscal year; the report's date columns are populated on that day only.
    Corrected mode uses a true as-of join and populates the date columns on every day.

    If ``days`` is bucketed by stock into ``n_buckets``, only the reports are shuffled.
    """
    return _forward_fill_reports(
        _with_effective_reports(days, reports, config, n_buckets), config
    )


def with_all_values(
    days: DataFrame,
    reports: DataFrame,
    axis: DataFrame,
    config: PanelConfig,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add report and rolling values in one shuffle, expanding reports last to keep rows narrow."""
    days_with_reports = _with_effective_reports(days, reports, config, n_buckets)
    return _forward_fill_reports(
        with_rolling_values(days_with_reports, axis, config), config
    )


def _with_effective_reports(
    days: DataFrame, reports: DataFrame, config: PanelConfig, n_buckets: int | None
) -> DataFrame:
    """Add a ``report`` struct that is set on each report's effective date and null elsewhere."""
    trade_rows = days.withColumn("traded", F.lit(True))
    report = F.struct(*REPORT_DATES, *FORWARD_FILL_COLUMNS).alias("report")
    event_cols = [*STOCK_KEY, F.col("effective_date").alias("trade_date"), report]
    if config.corrected:
        events = reports.select(*event_cols, F.lit(False).alias("traded"))
        if not n_buckets:
            return union_all([trade_rows, events])
        # A union preserves matching bucketing unless its first input is a catalog table.
        return union_all([events.repartition(n_buckets, *STOCK_KEY), trade_rows])
    same_year_reports = reports.filter(F.year("effective_date") == F.year("period_end"))
    if not n_buckets:
        return trade_rows.join(
            same_year_reports.select(*event_cols), STOCK_DAY_KEY, "left"
        )
    # Using the date as a second join key would shuffle the stock-days. A non-equi condition avoids
    # that and is cheap because each stock has few reports.
    same_day = F.datediff("trade_date", "report.effective_date") == 0
    bucketed_reports = same_year_reports.repartition(n_buckets, *STOCK_KEY).select(
        F.col("stock_id").alias("reporter"), report
    )
    joined = trade_rows.join(
        bucketed_reports, (F.col("stock_id") == F.col("reporter")) & same_day, "left"
    )
    return joined.drop("reporter")


def _forward_fill_reports(df: DataFrame, config: PanelConfig) -> DataFrame:
    fill_cols = (
        [*REPORT_DATES, *FORWARD_FILL_COLUMNS]
        if config.corrected
        else FORWARD_FILL_COLUMNS
    )
    filled = forward_fill(
        df.select("*", "report.*"), STOCK_KEY, ["trade_date", "traded"], fill_cols
    )
    return filled.filter(F.col("traded")).drop("traded", "report")


def with_rolling_values(
    days: DataFrame, axis: DataFrame, config: PanelConfig
) -> DataFrame:
    """Add the rolling window characteristics to each stock-day.

    In default mode, ``abnormal_turnover`` is a lagged mean of returns and ``reversal`` is a gross
    return. Corrected mode uses the ratio of recent to long-term turnover and a net return instead,
    and adds rolling means for ``turnover`` and ``illiquidity``.
    """
    ret = F.col("day_ret")
    short_window = Rolling(STOCK_KEY, "ret_slot", config.short_frame)
    return_stats = {
        "volatility": short_window.std(ret),
        "volatility_max": short_window.max(ret),
        "reversal": short_window.growth(ret),
    }
    days_with_slots = with_slots(days, axis, "trade_date")
    if config.corrected:
        return_stats["reversal"] -= 1
        days_with_slots = _with_average_liquidity(days_with_slots, config)
    else:
        return_stats["abnormal_turnover"] = Rolling(
            STOCK_KEY, "ret_slot", config.lagged_frame
        ).mean(ret)
    days_with_stats = days_with_slots.withColumns(return_stats)
    return days_with_stats.withColumns(
        {name: snap_to_zero(F.col(name)) for name in return_stats}
    )


def _with_average_liquidity(
    days_with_slots: DataFrame, config: PanelConfig
) -> DataFrame:
    turnover = F.col("day_turnover")
    impact = F.col("day_impact")
    means = days_with_slots.withColumns(
        {
            "turnover": Rolling(STOCK_KEY, "turnover_slot", config.long_frame).mean(
                turnover
            ),
            "recent_turnover": Rolling(
                STOCK_KEY, "turnover_slot", config.short_frame
            ).mean(turnover),
            "illiquidity": Rolling(STOCK_KEY, "impact_slot", config.short_frame).mean(
                impact
            ),
        }
    )
    return means.withColumn(
        "abnormal_turnover", F.try_divide("recent_turnover", "turnover")
    )


def same_day_exprs(config: PanelConfig) -> dict[str, Column]:
    """Return expressions for the characteristics derived from a trade row and its report values."""
    liquidity = {} if config.corrected else formulas.single_day_liquidity()
    return formulas.valuation_terms() | liquidity


def select_shared_values(day_values: DataFrame, config: PanelConfig) -> DataFrame:
    """Select the panel columns shared by all versions of a stock-day."""
    per_row_cols = VALUATION if config.corrected else [*VALUATION, *LIQUIDITY]
    shared_cols = [name for name in DERIVED if name not in per_row_cols]
    return day_values.select(
        F.year("trade_date").alias("year"), *STOCK_DAY_KEY, *shared_cols
    )


def profile_trade_keys(
    trades: DataFrame, n_rows: int | None = None, max_day_rows: int | None = None
) -> KeyProfile:
    """Profile the distribution of trade rows, and therefore panel rows, by year, stock and date."""
    trades_with_year = trades.withColumn("year", F.year("trade_date"))
    return KeyProfile(trades_with_year, PANEL_KEY, "received_at", n_rows, max_day_rows)


def build_panel_by_join(
    trades: DataFrame,
    shared: DataFrame,
    config: PanelConfig,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join ``shared`` stock-day values to all trades, including duplicates, and add per-row ratios.

    Including the date in the join key distributes a skewed stock across all tasks. A stock-day with
    more than ``max_group_rows`` rows is split further. These hot keys are detected from
    ``profile``, or by profiling the trades if it is omitted.
    """
    joined = (profile or profile_trade_keys(trades)).left_join(
        trades, shared, config.max_group_rows
    )
    return joined.withColumns(same_day_exprs(config)).select(
        *quote_names(trades.columns), *DERIVED
    )


def build_panel_by_stock(
    trades: DataFrame,
    reports: DataFrame,
    axis: DataFrame,
    config: PanelConfig,
    buckets: Buckets,
    stock_days: DataFrame | None = None,
) -> DataFrame:
    """Add all characteristics to every trade row with a single shuffle of the input trades.

    Window functions run directly on the trade rows within ``buckets``, so derived columns are not
    shuffled. Only skewed stocks are first aggregated to stock-days and then joined back by
    ``build_panel_by_join``.

    If ``stock_days`` is stored with the same bucketing, it supplies daily means without a shuffle.
    """
    # Temporarily alias extra source columns by position to avoid collisions with helper columns.
    known_cols = {*DAILY_TRADES.columns, "year"}
    aliases = [
        name if name in known_cols else f"further_{i}"
        for i, name in enumerate(trades.columns)
    ]
    renamed = trades.toDF(*aliases)
    if buckets.busy:
        reports = materialize(reports)
        axis = materialize(axis)

    non_skewed = buckets.deal(buckets.quiet_rows(renamed)).withColumn(
        "is_trade", F.lit(True)
    )
    if stock_days is None:
        non_skewed = with_day_means(non_skewed)
    else:
        non_skewed = union_all(
            [non_skewed, select_day_means(buckets.quiet_rows(stock_days))]
        )
    enriched = with_all_values(
        non_skewed, buckets.quiet_rows(reports), axis, config, buckets.n
    )
    panel = (
        enriched.filter("is_trade")
        .withColumns(same_day_exprs(config))
        .select(*aliases, *DERIVED)
    )
    if buckets.busy:
        skewed = buckets.busy_rows(renamed)
        days = (
            to_stock_days(skewed)
            if stock_days is None
            else buckets.busy_rows(stock_days)
        )
        days = with_all_values(days, buckets.busy_rows(reports), axis, config)
        panel = panel.union(
            build_panel_by_join(skewed, select_shared_values(days, config), config)
        )
    return panel.toDF(*trades.columns, *DERIVED)
