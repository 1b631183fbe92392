"""A date-by-stock matrix of any width, stored as column blocks with an index.

Parquet files and Spark plans don't scale to tens of thousands of columns, so stocks are partitioned
into blocks. Each block is a small wide-format table that a matrix tool can read independently::

    blocks/block_no=1/   trade_date, column_1, ..., column_64
    blocks/block_no=2/   ...
    index/               stock_id, block_no, column_no

A block has at most one row per trading day and a fixed number of columns, so the data per task is
bounded regardless of the number of stocks. *Aligned* matrices have the same stocks and dates in the
same positions, so their blocks can be combined element-wise.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.functions.names import quote_names
from factorloom.functions.numeric import nan_to_null
from factorloom.operators.groups import SplitGroups
from factorloom.sources.schemas import STOCK_KEY, STOCK_DAY_KEY
from factorloom.sources.scratch import (
    materialize_with_size,
    own_tables_released,
    stored,
)
from factorloom.sources.sinks import replacing

BLOCK_WIDTH = 64

# Target number of stock columns per task, regardless of the number of blocks.
_TASK_COLUMNS = 256
_INDEX_SCHEMA = "stock_id bigint, block_no int, column_no int"
_FOLDER_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


class BlockMatrix:
    """A matrix stored under ``folder`` by ``write``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    @classmethod
    def write(
        cls, days: DataFrame, value: Column, folder: str, width: int = BLOCK_WIDTH
    ) -> BlockMatrix:
        """Write one ``value`` per stock-day in ``days``, overwriting any existing matrix.

        The matrix includes every date and stock with a non-null value. Stocks are assigned to
        blocks in ascending order, only the last block may be narrower, and every block has a row
        for every date. The blocks and index are committed atomically.
        """
        spark = days.sparkSession
        with replacing(spark, folder) as staging_dir:
            _store(
                days.select(*STOCK_DAY_KEY, value.cast("double")), [staging_dir], width
            )
        return cls(spark, folder)

    @classmethod
    def write_aligned(
        cls, df: DataFrame, names: Sequence[str], folder: str, width: int = BLOCK_WIDTH
    ) -> dict[str, BlockMatrix]:
        """Write each named column as a matrix under ``folder/<name>``, in one atomic commit.

        Each cell is the mean for a stock-day, ignoring null and NaN. Every matrix includes all
        dates and stocks that have a value in any of the columns. ``df`` is scanned once.
        """
        names = list(dict.fromkeys(names))
        if not names or not all(map(_FOLDER_NAME_PATTERN.fullmatch, names)):
            raise ValueError(
                f"expected columns whose names can be those of folders, not {names}"
            )
        spark = df.sparkSession
        means = (
            F.avg(nan_to_null(F.col(name).cast("double")))
            for name in quote_names(names)
        )
        daily_df = df.groupBy(*STOCK_DAY_KEY).agg(*means)
        with replacing(spark, folder) as staging_dir:
            _store(daily_df, [f"{staging_dir}/{name}" for name in names], width)
        return {name: cls(spark, f"{folder}/{name}") for name in names}

    @cached_property
    def index(self) -> DataFrame:
        """Each stock's ``block_no`` and its ``column_no`` within the block, both 1-based."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._folder}/index")

    def cells(self) -> DataFrame:
        """Unpivot to one row per non-null ``value``, with its stock, date and block position."""
        max_width = F.coalesce(F.max("column_no"), F.lit(1))
        width, n_stocks = self.index.agg(max_width, F.count("*")).first()
        blocks = _repartition_by_block(self._blocks(range(1, width + 1)), n_stocks)
        headers = _build_block_headers(_repartition_by_block(self.index, n_stocks))
        row_no = F.row_number().over(
            Window.partitionBy("block_no").orderBy("trade_date")
        )
        values = F.posexplode(F.array(*_names(range(1, width + 1)))).alias(
            "place", "value"
        )
        long_df = (
            blocks.withColumn("row_no", row_no)
            .join(headers, "block_no")
            .select("*", values)
        )
        return long_df.filter(F.isnotnull("value")).select(
            F.col("stock_ids")[F.col("place")].alias("stock_id"),
            "trade_date",
            "block_no",
            (F.col("place") + 1).alias("column_no"),
            "row_no",
            "value",
        )

    def stacked(self) -> DataFrame:
        """Return the union of all blocks, with each row's ``stock_ids`` in column order."""
        column_nos = range(1, (self.index.agg(F.max("column_no")).first()[0] or 1) + 1)
        blocks = self._blocks(column_nos).join(
            _build_block_headers(self.index), "block_no"
        )
        return blocks.select("trade_date", "block_no", "stock_ids", *_names(column_nos))

    def columns(self, stock_ids: Sequence[int]) -> DataFrame:
        """Return all dates with a ``stock_<code>`` column per requested stock (null if unknown).

        Only the blocks that contain those stocks are read.
        """
        codes = list(dict.fromkeys(stock_ids))
        matched_df = self.index.filter(F.col("stock_id").isin(codes))
        positions = {row.stock_id: row for row in matched_df.collect()}
        column_nos = sorted({pos.column_no for pos in positions.values()})
        block_filter = F.col("block_no").isin(
            [pos.block_no for pos in positions.values()] or [1]
        )

        def build_column(code: int) -> Column:
            if code not in positions:
                return F.lit(None).cast("double")
            in_block = F.col("block_no") == positions[code].block_no
            return F.max(F.when(in_block, F.col(*_names([positions[code].column_no]))))

        by_date = self._blocks(column_nos).filter(block_filter).groupBy("trade_date")
        matrix = by_date.agg(
            F.count("*").alias("n"),
            *(build_column(c).alias(f"stock_{c}") for c in codes),
        )
        return matrix.drop("n")

    def _blocks(self, column_nos: Iterable[int]) -> DataFrame:
        value_fields = [f"{name} double" for name in _names(column_nos)]
        schema = ", ".join(["trade_date date", *value_fields, "block_no int"])
        return self._spark.read.schema(schema).parquet(f"{self._folder}/blocks")


def _names(column_nos: Iterable[int]) -> list[str]:
    return [f"column_{column_no}" for column_no in column_nos]


def _repartition_by_block(df: DataFrame, n_stocks: int) -> DataFrame:
    """Repartition by ``block_no``. Sparse blocks compress too well for size-based partitioning."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(n_stocks / _TASK_COLUMNS), parallelism), "block_no"
    )


def _build_block_headers(index: DataFrame) -> DataFrame:
    ordered_ids = F.sort_array(F.collect_list(F.struct("column_no", "stock_id")))[
        "stock_id"
    ]
    return index.groupBy("block_no").agg(ordered_ids.alias("stock_ids"))


def _store(days: DataFrame, folders: Sequence[str], width: int) -> None:
    """Write each column after the stock-day key as a matrix in the corresponding folder."""
    if width < 1:
        raise ValueError("a block must be at least one stock wide")
    value_cols = [f"value_{i}" for i in range(len(folders))]
    with own_tables_released(days.sparkSession):
        keyed_df = days.toDF(*STOCK_DAY_KEY, *value_cols).dropna(subset=STOCK_DAY_KEY)
        cells = stored(keyed_df.dropna("all", subset=value_cols))
        index, n_stocks, _ = materialize_with_size(_build_column_index(cells, width))
        n_full_blocks, remainder = divmod(n_stocks, width)
        for name, folder in zip(value_cols, folders):
            index.sortWithinPartitions(*STOCK_KEY).write.parquet(f"{folder}/index")
            values_df = cells.select(
                *STOCK_DAY_KEY, nan_to_null(F.col(name)).alias("value")
            )
            for positions, n_cols in [
                (index.filter(F.col("block_no") <= n_full_blocks), width),
                (index.filter(F.col("block_no") > n_full_blocks), remainder),
            ]:
                if n_cols:
                    writer = _pivot_blocks(
                        values_df, positions, n_cols, n_stocks
                    ).write.partitionBy("block_no")
                    writer.parquet(f"{folder}/blocks", mode="append")


def _build_column_index(cells: DataFrame, width: int) -> DataFrame:
    """Assign each stock a block and column number without a single-partition sort."""
    numbered = SplitGroups().number(
        cells.select(*STOCK_KEY).distinct(), [], STOCK_KEY, "number"
    )
    offset = F.col("number") - 1
    return numbered.select(
        *STOCK_KEY,
        (F.floor(offset / width) + 1).cast("int").alias("block_no"),
        (offset % width + 1).cast("int").alias("column_no"),
    )


def _pivot_blocks(
    cells: DataFrame, positions: DataFrame, width: int, n_stocks: int
) -> DataFrame:
    """Pivot the blocks in ``positions`` to wide format, null-padded so each has every date."""
    dates = cells.select(F.collect_set("trade_date")).scalar()
    blocks = positions.filter(F.col("column_no") == 1).select(
        "block_no", dates.alias("dates")
    )
    padding = blocks.select(
        "block_no", F.explode("dates").alias("trade_date"), F.lit(0), F.lit(None)
    )
    values = cells.join(positions, STOCK_KEY).select(
        "block_no", "trade_date", "column_no", "value"
    )
    row_key = ["block_no", "trade_date"]
    column_nos = list(range(1, width + 1))
    grouped = _repartition_by_block(values.union(padding), n_stocks).groupBy(*row_key)
    wide_df = grouped.pivot("column_no", column_nos).max("value")
    return wide_df.toDF(*row_key, *_names(column_nos)).sortWithinPartitions(*row_key)
