"""Trading calendar construction and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.asof import with_next_day

OPEN = "O"


def trading_days(market_calendar: DataFrame, markets: Sequence[int]) -> DataFrame:
    """Return the days on which any of ``markets`` is open, numbered from 1.

    All stocks share this calendar. It has one row per date, so it is small enough to broadcast
    regardless of the input size.
    """
    is_open = F.col("market_type").isin(*markets) & (F.col("state") == OPEN)
    open_days = (
        market_calendar.filter(is_open)
        .groupBy(F.col("day").alias("trade_date"))
        .agg(F.size(F.collect_set("market_type")).alias("open_markets"))
    )
    day_no = F.row_number().over(Window.orderBy("trade_date"))
    return open_days.select("trade_date", day_no.alias("day_no"), "open_markets")


def with_open_flag(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_open``: whether the row's ``trade_date`` is a trading day."""
    open_days = F.broadcast(calendar.select("trade_date", F.lit(True).alias("is_open")))
    return trades.join(open_days, "trade_date", "left").select(
        *trades.columns, F.col("is_open").isNotNull().alias("is_open")
    )


def with_effective_date(
    df: DataFrame, calendar: DataFrame, publish_date_col: str
) -> DataFrame:
    """Add ``effective_date``, the first trading day strictly after ``publish_date_col``.

    The publication date itself is excluded because announcements may come after the market close.
    """
    return with_next_day(
        df, calendar.select("trade_date"), publish_date_col, "effective_date"
    )
