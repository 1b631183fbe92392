"""Reshape daily returns into grids and wide tables for matrix operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import snap_to_zero
from factorloom.operators.reshape import densify, to_wide
from factorloom.sources.schemas import STOCK_KEY, STOCK_DAY_KEY


def build_return_grid(stock_days: DataFrame, axis: DataFrame) -> DataFrame:
    """Build the dense stock-by-date grid of returns in long format, with null where missing."""
    grid = densify(stock_days, axis, "stock_id", "trade_date", "ret_slot", "day_ret")
    return grid.select(
        *STOCK_DAY_KEY,
        F.col("ret_slot").alias("slot_no"),
        snap_to_zero(F.col("day_ret")).alias("ret"),
    )


def collect_stock_ids(trades: DataFrame) -> list[int] | None:
    """Collect the sorted IDs of stocks with a return, or None if there are too many to pivot."""
    pivot_limit = int(trades.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    stocks = (
        trades.filter(F.isnotnull("ret"))
        .select(*STOCK_KEY)
        .distinct()
        .take(pivot_limit + 1)
    )
    return (
        sorted(row.stock_id for row in stocks) if len(stocks) <= pivot_limit else None
    )


def pivot_stock_returns(
    trades: DataFrame, axis: DataFrame, stock_ids: Sequence[int]
) -> DataFrame:
    """Pivot daily returns to one row per slot and one ``stock_<id>`` column per requested stock.

    Dates come from the market-wide axis, so matrices for different sets of stocks are aligned.
    """
    unique_ids = list(dict.fromkeys(stock_ids))
    dates = axis.filter(F.isnotnull("ret_slot")).select("trade_date")
    if not unique_ids:
        return dates
    selected_trades = trades.filter(F.col("stock_id").isin(unique_ids))
    matrix = (
        selected_trades.groupBy("trade_date").pivot("stock_id", unique_ids).avg("ret")
    )
    renamed = matrix.toDF(
        "trade_date", *(f"stock_{stock_id}" for stock_id in unique_ids)
    )
    return dates.join(renamed, "trade_date", "left")


def pivot_market_returns(trades: DataFrame, markets: Sequence[int]) -> DataFrame:
    """Pivot equal-weighted returns to one row per date and one column per market."""
    market_type = F.col("market_type")
    market = F.when(market_type.isin(*markets), market_type.cast("string")).otherwise(
        "other"
    )
    stock_returns = (
        trades.filter(F.isnotnull("ret"))
        .groupBy(*STOCK_DAY_KEY, market.alias("market"))
        .agg(F.avg("ret").alias("ret"))
    )
    columns = {f"market_{label}": str(label) for label in (*markets, "other")}
    matrix = to_wide(stock_returns, ["trade_date"], "market", "ret", columns)
    return matrix.withColumns({name: snap_to_zero(F.col(name)) for name in columns})
