"""Check two assumptions about filings: deadlines are met and corrections are immaterial."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import filing_deadline
from factorloom.functions.parsing import parse_iso_date
from factorloom.operators.reshape import union_all
from factorloom.plans.statements import filter_consolidated
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import STATEMENT_TABLES

# A correction within this many months of period end arrives while the report is still the latest.
QUICK_CORRECTION_MONTHS = 4


def summarize_filing_delays(announcements: DataFrame) -> DataFrame:
    """Summarize filing delays in days and count missed deadlines per period."""
    delay = F.datediff("reported_date", "period_end")
    is_late = F.col("reported_date") > filing_deadline(F.col("period_end"))
    # The exact percentile keeps one counter per distinct delay, so the calendar bounds its memory.
    percentiles = F.percentile(delay, [0.5, 0.9])
    return announcements.groupBy("period_end").agg(
        F.count("*").alias("n_reports"),
        F.count_if(F.isnull("reported_date")).alias("n_undated"),
        F.count_if(is_late).alias("n_late"),
        percentiles[0].alias("median_delay"),
        percentiles[1].alias("p90_delay"),
        F.max(delay).alias("max_delay"),
    )


def summarize_correction_lags(data: MarketData) -> DataFrame:
    """Count corrected rows and quick corrections per statement table and fiscal year."""
    statements = union_all(
        filter_consolidated(data[table]).select(
            F.lit(table.name).alias("table_name"),
            "period_end",
            "correction_flag",
            "notice_dates",
        )
        for table in STATEMENT_TABLES
    )
    is_corrected = F.col("correction_flag") == 1
    first_notice = F.array_min(
        F.transform(F.split("notice_dates", ","), parse_iso_date)
    )
    cutoff_date = F.last_day(F.add_months("period_end", QUICK_CORRECTION_MONTHS))
    counts = (
        statements.withColumn("notice_date", F.when(is_corrected, first_notice))
        .groupBy("table_name", F.year("period_end").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_corrected).alias("n_corrected"),
            F.count_if(is_corrected & F.isnull("notice_date")).alias("n_undated"),
            F.count_if(F.col("notice_date") <= cutoff_date).alias("n_quick"),
        )
    )
    return counts.withColumn("quick_share", F.col("n_quick") / F.col("n_rows"))
