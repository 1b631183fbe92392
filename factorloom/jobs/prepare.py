"""Precompute table statistics and bucketed trades for reuse across queries.

Without this step, every query first computes table statistics to choose a safe plan, then shuffles
all trades to co-locate each stock's rows and deduplicate them by stock and date.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG
from factorloom.plans import statements
from factorloom.plans.trades import stock_buckets, to_bucketed_stock_days
from factorloom.sources.files import JsonRecordStore
from factorloom.sources.market_data import STATEMENT_FACTS, TRADE_FACTS, MarketData
from factorloom.sources.schemas import AMOUNT_TABLES, DAILY_TRADES, STOCK_DAY_KEY, Table


def prepare_tables(
    spark: SparkSession,
    folder: str,
    prepared_folder: str | None = None,
    buckets: int | None = None,
) -> MarketData:
    """Record table statistics, bucket the trades by stock, and return the prepared tables.

    Trades are written as stock-day rows to ``buckets`` sorted files. The default is the number of
    shuffle partitions, or more if a bucket would be too large to sort in memory.
    Each stock has at most one row per day, so a heavily traded stock cannot skew its bucket. The
    output is independent of the mode and sample. Missing or already prepared tables are skipped.
    """
    data = MarketData.from_tables(spark, folder, prepared_folder)
    files = JsonRecordStore(spark, folder)

    def tables_exist(tables: Collection[Table]) -> bool:
        return all(f"{table.name}.parquet" in files for table in tables)

    if tables_exist(AMOUNT_TABLES) and not data.statement_facts:
        longest_history = statements.longest_history(statements.amount_tables(data))
        data.prepared.record(*STATEMENT_FACTS, {"longest_history": longest_history})
    if tables_exist([DAILY_TRADES]) and not data.trade_facts:
        observation = Observation()
        trades = data[DAILY_TRADES]
        bucket_spec = stock_buckets(trades, DEFAULT_CONFIG)
        buckets = buckets or max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_spec.n
        )
        with_counts = to_bucketed_stock_days(
            trades, replace(bucket_spec, n=buckets), F.count("*").alias("n")
        )
        stock_days = with_counts.observe(
            observation,
            F.sum("n").alias("n_rows"),
            F.max("n").alias("busiest_day"),
            F.approx_count_distinct("stock_id").alias("n_stocks"),
        )
        layout = data.prepared.write_buckets(
            stock_days.drop("n"), STOCK_DAY_KEY, buckets
        )
        stats = {name: value or 0 for name, value in observation.get.items()}
        data.prepared.record(*TRADE_FACTS, stats | {"stock_days": layout})
    return MarketData.from_tables(spark, folder, prepared_folder)
