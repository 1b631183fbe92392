"""Ingestion and export jobs, each exposed as a query over a folder of typed tables.

If ``output`` is omitted, a job writes to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.functions.numeric import snap_to_zero
from factorloom.jobs import ingest
from factorloom.jobs.block_matrix import BLOCK_WIDTH, BlockMatrix
from factorloom.jobs.prepare import prepare_tables
from factorloom.plans.announcements import build_validity_intervals
from factorloom.plans.flow import PanelFlow
from factorloom.sources.downloads import parse_income
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import DOWNLOADS, INCOME_STATEMENTS
from factorloom.sources.scratch import materialize, new_scratch_path
from factorloom.sources.sinks import replace_table


def ingest_income_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the income CSV downloads using their headers and quarantine malformed lines."""
    downloads = MarketData.from_tables(spark, folder)[DOWNLOADS]
    return ingest.ingest_income(downloads, output or new_scratch_path(spark, "ingest"))


def ingest_announcement_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the announcement CSV downloads, keeping the first valid line for each report."""
    downloads = MarketData.from_tables(spark, folder)[DOWNLOADS]
    return ingest.ingest_announcements(
        downloads, output or new_scratch_path(spark, "ingest")
    )


def report_validity_intervals(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write a history table of the intervals when each report was its stock's latest public one."""
    flow = PanelFlow.open(spark, folder, config)
    path = f"{output or new_scratch_path(spark, 'history')}/report_intervals"
    return replace_table(build_validity_intervals(flow.announced, flow.calendar), path)


def export_full_return_matrix(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    output: str | None = None,
    block_width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Write all stock returns as column blocks to ``<output>/return_matrix`` and read them back."""
    stock_days = PanelFlow.open(spark, folder, config).stock_days
    daily_return = snap_to_zero(F.col("day_ret"))
    path = f"{output or new_scratch_path(spark, 'matrix')}/return_matrix"
    return (
        BlockMatrix.write(stock_days, daily_return, path, block_width)
        .cells()
        .withColumnRenamed("value", "ret")
    )


def prepared_daily_panel(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Bucket the trades by stock in ``<output>/prepared`` and build the panel from them."""
    prepared_folder = f"{output or new_scratch_path(spark, 'tables')}/prepared"
    return PanelFlow(prepare_tables(spark, folder, prepared_folder), config).panel
