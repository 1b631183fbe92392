"""Cleaned inputs and individual series for debugging unexpected panel values.

Like the panel stages, each is a query over a folder of typed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.operators.axis import slot_lag, with_slots
from factorloom.operators.dedupe import keep_first, keep_last
from factorloom.operators.groups import forward_fill
from factorloom.operators.reshape import to_long, union_all
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.plans.flow import PanelFlow
from factorloom.plans.statements import filter_consolidated
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import (
    ANNOUNCEMENTS,
    DISCLOSED_INDICATORS,
    REPORT_KEY,
    STATEMENT_TABLES,
    STOCK_KEY,
    STOCK_DAY_KEY,
)


def tidy_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Union the consolidated rows of the four statement tables, each with its own amounts."""
    data = MarketData.from_tables(spark, folder)
    return union_all(
        filter_consolidated(data[table]).select(
            F.lit(table.name).alias("table_name"), "seq", *REPORT_KEY, *table.amounts
        )
        for table in STATEMENT_TABLES
    )


def tidy_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-recurring gains and losses without deduplicating reports."""
    return MarketData.from_tables(spark, folder)[DISCLOSED_INDICATORS]


def tidy_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate announcements, keeping each report's first row even if its date is null."""
    return keep_first(
        MarketData.from_tables(spark, folder)[ANNOUNCEMENTS], REPORT_KEY, "seq"
    )


def first_known_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's first dated announcement; the panel may use the deadline instead."""
    announcements = MarketData.from_tables(spark, folder)[ANNOUNCEMENTS]
    return keep_first(
        announcements.filter(F.isnotnull("reported_date")), REPORT_KEY, "seq"
    )


def previous_report_dates(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each complete report's date, the prior period's date and the out-of-order flag."""
    periods = PanelFlow.open(spark, folder, config).periods
    return periods.select(*REPORT_KEY, "announce_date", "previous_date", "out_of_order")


def newest_trades(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest version of each valid stock-day, sorted by stock and date."""
    trades = PanelFlow.open(spark, folder, config).trades
    return keep_last(trades, STOCK_DAY_KEY, "received_at").orderBy(*STOCK_DAY_KEY)


def last_known_prices(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the closing price and market caps per stock-day, forward-filled within each stock."""
    price_cols = ["close", "float_cap_k", "total_cap_k"]
    stock_days = PanelFlow.open(spark, folder, config).stock_days.select(
        *STOCK_DAY_KEY, *price_cols
    )
    return forward_fill(stock_days, STOCK_KEY, ["trade_date"], price_cols)


def adjacent_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each stock-day's return with its lag and lead by one market session."""
    flow = PanelFlow.open(spark, folder, config)
    return with_slots(flow.stock_days, flow.trade_axis, "trade_date").select(
        *STOCK_DAY_KEY,
        slot_lag("day_ret", STOCK_KEY, "ret_slot", 1).alias("previous_ret"),
        F.col("day_ret").alias("ret"),
        slot_lag("day_ret", STOCK_KEY, "ret_slot", -1).alias("following_ret"),
    )


def long_panel(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Unpivot the latest version of each stock-day to one row per characteristic, keeping nulls."""
    latest = PanelFlow.open(spark, folder, config).latest_panel
    return to_long(latest, STOCK_DAY_KEY, CHARACTERISTICS, "characteristic", "value")
