"""Ingest raw CSV downloads, each stored as whole-file text with its own header.

Spark's CSV reader applies one header to all files and does not expose line numbers, so the files are
parsed with column expressions instead. Invalid lines are retained with a rejection reason.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.parsing import (
    csv_fields,
    parse_amount,
    parse_date,
    parse_stock_code,
    unquote,
)
from factorloom.sources.exports import ExportError
from factorloom.sources.files import JsonRecordStore
from factorloom.sources.schemas import REPORT_KEY
from factorloom.sources.scratch import create_local_dataframe

LINE_KEY = ["file_id", "line_no"]
PROVENANCE_COLUMNS = ["file_name", "raw_text"]


def read_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Read each .csv file under ``root`` into a single row with its raw content.

    ``dataset`` is the top-level directory of the relative ``file_name``. ``file_id`` is the
    parenthesized number a browser appends to the name, or 0 if absent; it must be unique per dataset.
    """
    binary_files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    prefix_len = len(JsonRecordStore(spark, root).location) + 1
    non_empty = binary_files.select(
        F.substr("path", F.lit(prefix_len + 1)).alias("file_name"),
        F.col("content").cast("string").alias("csv_text"),
        F.col("length").alias("n_bytes"),
    )
    # Spark lists empty files but returns no rows for them, so add placeholder rows.
    paths = (
        urllib.parse.unquote(uri).replace(":///", ":/", 1)
        for uri in binary_files.inputFiles()
    )
    placeholders = create_local_dataframe(
        spark, [(path[prefix_len:], "", 0) for path in paths], non_empty.schema.toDDL()
    )
    file_id = F.regexp_extract("file_name", r"\((\d+)\)[^/(]*\z", 1).try_cast("bigint")
    files = non_empty.union(
        placeholders.join(non_empty, "file_name", "left_anti")
    ).select(
        F.coalesce(file_id, F.lit(0)).alias("file_id"),
        "file_name",
        F.substring_index("file_name", "/", 1).alias("dataset"),
        "csv_text",
        "n_bytes",
    )
    if (
        duplicate := files.groupBy("dataset", "file_id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise ExportError(
            f"several {duplicate.dataset} downloads have the number {duplicate.file_id}"
        )
    return files


def split_lines(
    downloads: DataFrame, dataset: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty data line, with ``columns`` extracted as strings."""
    text = F.regexp_replace("csv_text", "\\A\ufeff", "")
    files = downloads.filter(F.col("dataset") == dataset).withColumn(
        "lines", F.split(text, "\r?\n")
    )
    header = F.transform(csv_fields(F.get("lines", 0)), unquote)
    column_indices = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(header, name) - 1
    )
    lines = (
        files.withColumn("places", column_indices.cast("array<int>"))
        .select(
            "file_id",
            "file_name",
            "places",
            F.posexplode("lines").alias("index", "raw_text"),
        )
        .filter((F.col("index") > 0) & (F.col("raw_text") != ""))
        .withColumns(
            {"line_no": F.col("index") + 1, "fields": csv_fields(F.col("raw_text"))}
        )
    )
    values = [
        unquote(F.get("fields", F.col("places")[i])).alias(c)
        for i, c in enumerate(columns)
    ]
    return lines.select(*LINE_KEY, *PROVENANCE_COLUMNS, *values)


def parse_income(downloads: DataFrame) -> DataFrame:
    """Parse income statement lines, recording each line's first validation error in ``problem``."""
    lines = split_lines(
        downloads, "income", ["Stkcd", "Accper", "Typrep", "B002000000"]
    )
    typed_cols = {
        "stock_id": parse_stock_code(F.col("Stkcd")),
        "period_end": parse_date(F.col("Accper")),
        "report_type": F.col("Typrep"),
        "net_profit": parse_amount(F.col("B002000000")),
    }
    error_code = (
        F.when(F.isnull("stock_id"), "bad_stock")
        .when(F.isnull("period_end"), "bad_period")
        .when(F.isnull("net_profit") & F.isnotnull("B002000000"), "bad_amount")
    )
    return lines.withColumns(typed_cols).select(
        *LINE_KEY, *typed_cols, error_code.alias("problem"), *PROVENANCE_COLUMNS
    )


def parse_announcements(downloads: DataFrame) -> DataFrame:
    """Parse announcement lines, flagging the valid ones as ``readable``."""
    lines = split_lines(downloads, "announcements", ["Stkcd", "Accper", "Annodt"])
    typed_cols = {
        "stock_id": parse_stock_code(F.col("Stkcd")),
        "period_end": parse_date(F.col("Accper")),
        "reported_date": parse_date(F.col("Annodt")),
    }
    is_valid = (
        F.isnotnull("stock_id")
        & F.isnotnull("period_end")
        & (F.isnotnull("reported_date") | F.isnull("Annodt"))
    )
    return lines.withColumns(typed_cols).select(
        *LINE_KEY, *typed_cols, is_valid.alias("readable"), *PROVENANCE_COLUMNS
    )


def with_announcement_status(lines: DataFrame) -> DataFrame:
    """Mark lines 'kept' (first valid line per report), 'repeated' (duplicate) or 'rejected' (invalid).

    ``lines`` is scanned twice. First occurrences are joined back on the line key, which cannot be skewed.
    """
    valid_lines = lines.filter(F.col("readable"))
    first_lines = valid_lines.groupBy(*REPORT_KEY).agg(
        F.min(F.struct(*LINE_KEY)).alias("line")
    )
    first_line_keys = first_lines.select("line.*", F.lit(True).alias("kept"))
    status = (
        F.when(F.col("kept"), "kept")
        .when(F.col("readable"), "repeated")
        .otherwise("rejected")
    )
    return (
        lines.join(first_line_keys, LINE_KEY, "left")
        .withColumn("status", status)
        .drop("kept", "readable")
    )
