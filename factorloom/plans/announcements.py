"""Report publication dates and validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import filing_deadline
from factorloom.operators.dedupe import keep_first
from factorloom.plans.calendar import with_effective_date
from factorloom.sources.schemas import REPORT_KEY, STOCK_KEY


def assign_publication_dates(announcements: DataFrame) -> DataFrame:
    """Return one publication date per stock and period.

    Deduplication keeps the first row in export order, even if its date is null. A missing date
    falls back to the statutory filing deadline, the last day on which the report could have been
    published, and is flagged as ``imputed``.
    """
    deduplicated = keep_first(announcements, REPORT_KEY, "seq")
    announce_date = F.coalesce("reported_date", filing_deadline(F.col("period_end")))
    dated = deduplicated.select(
        *REPORT_KEY, "reported_date", announce_date.alias("announce_date")
    )
    return dated.withColumn(
        "imputed", ~F.col("announce_date").eqNullSafe(F.col("reported_date"))
    )


def drop_superseded(reports: DataFrame, date_col: str) -> DataFrame:
    """Drop a report if a later period of its stock has the same or an earlier ``date_col``."""
    newest_first = Window.partitionBy(*STOCK_KEY).orderBy(F.desc("period_end"))
    superseded_on = F.min(date_col).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = reports.withColumn(
        "_news", F.coalesce(F.col(date_col) < superseded_on, F.lit(True))
    )
    return flagged.filter(F.col("_news")).drop("_news")


def build_validity_intervals(
    dated_reports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the trading-day interval during which each report was its stock's latest.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    effective = with_effective_date(dated_reports, calendar, "announce_date")
    current = drop_superseded(
        effective.filter(F.isnotnull("effective_date")), "effective_date"
    )
    newest_first = Window.partitionBy(*STOCK_KEY).orderBy(F.desc("period_end"))
    return current.select(
        *REPORT_KEY,
        "announce_date",
        F.col("effective_date").alias("valid_from"),
        F.lag("effective_date").over(newest_first).alias("valid_to"),
    )
