"""Data quality and audit queries, each reading a folder of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.plans.daily import with_report_values
from factorloom.plans.flow import PanelFlow
from factorloom.plans.reports import FORWARD_FILL_COLUMNS
from factorloom.quality import coverage, filings, reports, validation
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import DAILY_TRADES, STOCK_DAY_KEY
from factorloom.sources.scratch import new_scratch_path


def validate_inputs(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Count the input rows failing each validation rule and write them to ``<output>/failures``."""
    flow = PanelFlow.open(spark, folder, config)
    return validation.validate(flow, output or new_scratch_path(spark, "validation"))


def filing_delay_profile(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize filing delays and missed deadlines per period."""
    return filings.summarize_filing_delays(
        PanelFlow.open(spark, folder, config).announced
    )


def correction_lag_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count statements corrected within four months; the panel ignores corrections."""
    return filings.summarize_correction_lags(MarketData.from_tables(spark, folder))


def report_fate_audit(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Show whether each announced report reaches the daily panel or which rule excluded it."""
    return reports.classify_report_outcomes(
        PanelFlow.open(spark, folder, config.in_mode(corrected=False))
    )


def imputation_summary(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count reported, imputed, missing and dropped values per amount column and fiscal year."""
    flow = PanelFlow.open(spark, folder, config)
    return reports.count_imputations(flow.assembled, flow.imputed)


def fundamental_staleness(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the age of the daily values' source reports by month."""
    return reports.summarize_staleness(
        PanelFlow.open(spark, folder, config).report_values
    )


def asof_correction_impact(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the daily report values that the corrected mode adds, removes or changes, by year."""
    default_flow = PanelFlow.open(spark, folder, config.in_mode(corrected=False))
    corrected_flow = PanelFlow(default_flow.data, config.in_mode(corrected=True))
    baseline = default_flow.report_values.select(
        *STOCK_DAY_KEY, F.struct(*FORWARD_FILL_COLUMNS).alias("before")
    )
    comparison = with_report_values(
        baseline, corrected_flow.effective_reports, corrected_flow.config
    )
    return reports.count_value_changes(comparison)


def characteristic_coverage(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile the nulls, infinities and distribution of each characteristic by year."""
    flow = PanelFlow.open(spark, folder, config)
    return coverage.profile_characteristics(flow.panel, flow.config.max_group_rows)


def approx_characteristic_breakpoints(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate yearly percentiles of each characteristic over the full daily panel."""
    return coverage.estimate_breakpoints(PanelFlow.open(spark, folder, config).panel)


def approx_trade_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct stock and stock-day counts in the archive by month, by year and overall."""
    return coverage.estimate_trade_coverage(
        MarketData.from_tables(spark, folder)[DAILY_TRADES]
    )
