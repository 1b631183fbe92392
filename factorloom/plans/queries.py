"""Queries for the panel and its intermediate stages, each reading a folder of typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.functions import formulas
from factorloom.jobs.block_matrix import BlockMatrix
from factorloom.plans import daily, matrices, statements, trades
from factorloom.plans.calendar import with_effective_date
from factorloom.plans.flow import PanelFlow
from factorloom.plans.reports import (
    FORWARD_FILL_COLUMNS,
    LAGS,
    REPORT_DATES,
    with_fiscal_year_month,
)
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import (
    AMOUNT_COLUMNS,
    ANNOUNCEMENTS,
    INCOME_STATEMENTS,
    REPORT_KEY,
    STOCK_DAY_KEY,
    TRADE_VERSION_KEY,
)
from factorloom.sources.scratch import new_scratch_path


def trading_calendar(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the numbered trading days with the count of open markets on each."""
    return PanelFlow.open(spark, folder, config).calendar


def announcement_dates(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one publication date per announced report, defaulting to the filing deadline."""
    return PanelFlow.open(spark, folder, config).announced


def next_trading_day(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each announcement row with the next trading day and the number of days until it."""
    flow = PanelFlow.open(spark, folder, config)
    announcements = with_effective_date(
        flow.data[ANNOUNCEMENTS], flow.calendar, "reported_date"
    )
    return announcements.withColumn(
        "wait_days", F.datediff("effective_date", "reported_date")
    )


def merged_statements(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join the consolidated statements and indicators, including unannounced reports."""
    flow = PanelFlow.open(spark, folder, config)
    merged = statements.merge(flow.amount_tables, flow.histories)
    return merged.select(*REPORT_KEY, "variant", *AMOUNT_COLUMNS)


def assemble_fundamentals(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the announced reports in the sample period with their as-reported amounts."""
    assembled = with_fiscal_year_month(PanelFlow.open(spark, folder, config).assembled)
    return assembled.select(
        *REPORT_KEY, "variant", "reported_date", "year", "month", *AMOUNT_COLUMNS
    )


def impute_fundamentals(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the reports that are complete after forward-filling within each stock."""
    return PanelFlow.open(spark, folder, config).imputed.select(
        *REPORT_KEY, "variant", *AMOUNT_COLUMNS
    )


def fundamental_lags(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each report's prior-period and year-ago amounts on the market-wide period axis."""
    return PanelFlow.open(spark, folder, config).periods.select(*REPORT_KEY, *LAGS)


def resolve_report_order(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the reports retained after resolving out-of-order and same-day publications.

    ``variant`` is the retained row's number in ``impute_fundamentals``, or null on int overflow.
    """
    published = PanelFlow.open(spark, folder, config.in_mode(corrected=False)).published
    variant = F.col("n_variants").try_cast("int").alias("variant")
    return published.select(*REPORT_KEY, variant, "announce_date", "previous_date")


def accrual_breakdown(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each report's accruals and the underlying balance sheet changes."""
    terms = formulas.accrual_terms()
    flow = PanelFlow.open(spark, folder, config)
    return flow.published.withColumns(terms).select(*REPORT_KEY, *terms)


def operating_asset_breakdown(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each report's net operating assets and the underlying assets and liabilities."""
    terms = formulas.operating_terms()
    flow = PanelFlow.open(spark, folder, config)
    return flow.published.withColumns(terms).select(*REPORT_KEY, *terms)


def quarterly_factors(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return profitability, investment, accruals and net operating assets per published report."""
    return PanelFlow.open(spark, folder, config).factors


def quarterly_factors_corrected(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return quarterly factors using only data that was public when each report was published."""
    return PanelFlow.open(spark, folder, config.in_mode(corrected=True)).factors


def effective_reports(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the quarterly factors with the first trading day after their publication."""
    return PanelFlow.open(spark, folder, config).effective_reports


def trailing_year_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-quarter and trailing twelve-month profits, comparable across quarters."""
    return statements.compute_trailing_profits(
        MarketData.from_tables(spark, folder)[INCOME_STATEMENTS]
    )


def tidy_trades(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the trade rows that fall on trading days in the sample years."""
    return PanelFlow.open(spark, folder, config).trades


def stock_day_means(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Average the versions of each stock-day, adding version counts and the range of returns."""
    return trades.average_versions(PanelFlow.open(spark, folder, config).trades)


def suspension_spells(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the runs of consecutive trading days on which a listed stock did not trade."""
    flow = PanelFlow.open(spark, folder, config)
    return trades.find_suspensions(flow.stock_days, flow.calendar)


def dense_return_grid(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the full stock-by-date grid of daily returns, with explicit rows for missing values."""
    flow = PanelFlow.open(spark, folder, config)
    return matrices.build_return_grid(flow.stock_days, flow.trade_axis)


def stock_return_matrix(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    stock_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build a date-by-stock return matrix; ``stock_ids`` defaults to all stocks with returns.

    If the market has more stocks than ``spark.sql.pivotMaxValues`` allows, the full matrix is
    returned as vertically stacked column blocks; see ``BlockMatrix.stacked``.
    """
    flow = PanelFlow.open(spark, folder, config)
    if stock_ids is None:
        stock_ids = matrices.collect_stock_ids(flow.trades)
    if stock_ids is None:
        blocks_path = new_scratch_path(spark, "return-matrix")
        return BlockMatrix.write(
            flow.stock_days, F.col("day_ret"), blocks_path
        ).stacked()
    return matrices.pivot_stock_returns(
        flow.trades, flow.trade_axis, stock_ids
    ).orderBy("trade_date")


def market_return_matrix(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a date-by-market matrix of equal-weighted returns."""
    flow = PanelFlow.open(spark, folder, config)
    return matrices.pivot_market_returns(flow.trades, flow.config.markets)


def point_in_time_fundamentals(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each stock-day with values forward-filled from the reports matched to date."""
    flow = PanelFlow.open(spark, folder, config.in_mode(corrected=False))
    return flow.report_values.select(
        *STOCK_DAY_KEY, *REPORT_DATES, *FORWARD_FILL_COLUMNS
    )


def asof_fundamentals(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each stock-day with the latest public report values, including annual reports."""
    stock_days = PanelFlow.open(
        spark, folder, config.in_mode(corrected=True)
    ).report_values
    return stock_days.select(*STOCK_DAY_KEY, *REPORT_DATES, *FORWARD_FILL_COLUMNS)


def same_day_characteristics(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return size, valuation ratios, illiquidity and turnover for each stock-day version."""
    flow = PanelFlow.open(spark, folder, config.in_mode(corrected=False))
    report_values = flow.report_values.select(*STOCK_DAY_KEY, *FORWARD_FILL_COLUMNS)
    versions = flow.trades.dropDuplicates(TRADE_VERSION_KEY).join(
        report_values, STOCK_DAY_KEY, "left"
    )
    exprs = daily.same_day_exprs(flow.config)
    return versions.withColumns(exprs).select(*TRADE_VERSION_KEY, *exprs)


def rolling_return_characteristics(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute rolling volatility, maximum return, lagged mean return and reversal per stock-day."""
    flow = PanelFlow.open(spark, folder, config.in_mode(corrected=False))
    return flow.rolling_values.select(*STOCK_DAY_KEY, *daily.ROLLING)


def rolling_liquidity(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return yearly mean turnover, abnormal turnover and monthly mean illiquidity per stock-day."""
    stock_days = PanelFlow.open(
        spark, folder, config.in_mode(corrected=True)
    ).rolling_values
    return stock_days.select(
        *STOCK_DAY_KEY, "turnover", "abnormal_turnover", "illiquidity"
    )


def daily_panel(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the panel directly from typed tables without writing it to storage."""
    return PanelFlow.open(spark, folder, config).panel


def daily_panel_corrected(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the corrected-mode panel directly from typed tables without writing it to storage."""
    return PanelFlow.open(spark, folder, config.in_mode(corrected=True)).panel
