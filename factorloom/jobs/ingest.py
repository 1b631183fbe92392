"""Ingest raw downloads into typed tables and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.sources import downloads
from factorloom.sources.downloads import PROVENANCE_COLUMNS, LINE_KEY
from factorloom.sources.schemas import DOWNLOADS
from factorloom.sources.scratch import materialize
from factorloom.sources.sinks import create_table, replace_table


def load_downloads(spark: SparkSession, root: str, tables_dir: str) -> DataFrame:
    """Overwrite the downloads table in ``tables_dir`` with the CSV files under ``root``."""
    files = downloads.read_downloads(spark, root)
    return replace_table(files, f"{tables_dir}/{DOWNLOADS.name}.parquet")


def ingest_income(files: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/income`` and ``<output>/income_quarantine``; return each line's status."""
    lines = materialize(downloads.parse_income(files))
    is_valid = F.isnull("problem")
    create_table(
        lines.filter(is_valid).drop("problem", *PROVENANCE_COLUMNS), f"{output}/income"
    )
    rejected_df = lines.filter(~is_valid).select(
        *LINE_KEY, *PROVENANCE_COLUMNS, "problem"
    )
    create_table(rejected_df, f"{output}/income_quarantine")
    return lines.drop(*PROVENANCE_COLUMNS)


def ingest_announcements(files: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/announcements`` and its quarantine table; return each line's status."""
    parsed_df = materialize(downloads.parse_announcements(files))
    lines = downloads.with_announcement_status(parsed_df)
    status = F.col("status")
    valid_df = lines.filter(status == "kept").drop("status", *PROVENANCE_COLUMNS)
    create_table(valid_df, f"{output}/announcements")
    rejected_df = parsed_df.filter(~F.col("readable")).select(
        *LINE_KEY, *PROVENANCE_COLUMNS
    )
    create_table(rejected_df, f"{output}/announcements_quarantine")
    return lines.drop(*PROVENANCE_COLUMNS)
