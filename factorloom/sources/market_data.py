"""Input data for all jobs: typed vendor tables with canonical column names."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.prepared import PreparedCache
from factorloom.sources.schemas import AMOUNT_TABLES, DAILY_TRADES, Table

STATEMENT_FACTS = "statements", AMOUNT_TABLES
TRADE_FACTS = "trades", (DAILY_TRADES,)


class MarketData:
    """Lazily loaded DataFrames keyed by table, as in ``data[DAILY_TRADES]``.

    Only the tables that a job reads need to exist.
    """

    def __init__(
        self,
        loader: Callable[[Table], DataFrame],
        prepared_cache: PreparedCache | None = None,
    ) -> None:
        self._load = cache(loader)
        self.prepared = prepared_cache

    def __getitem__(self, table: Table) -> DataFrame:
        return self._load(table)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, folder: str, cache_dir: str | None = None
    ) -> MarketData:
        """Load tables from ``<folder>/<table>.parquet`` using their declared schemas.

        ``cache_dir`` holds the output of ``jobs.prepare`` and defaults to ``<folder>/_prepared``.
        """

        def load_table(table: Table) -> DataFrame:
            reader = spark.read.schema(table.source_schema)
            return table.readable(reader.parquet(f"{folder}/{table.name}.parquet"))

        return cls(load_table, PreparedCache(spark, folder, cache_dir))

    @cached_property
    def statement_facts(self) -> dict[str, Any]:
        """Cached statement metadata (``longest_history``), or an empty dict if missing or stale."""
        return self.prepared.recall(*STATEMENT_FACTS) if self.prepared else {}

    @cached_property
    def trade_facts(self) -> dict[str, Any]:
        """Cached trade metadata, or an empty dict if missing or stale.

        The keys are ``n_rows``, ``n_stocks``, ``busiest_day`` and ``stock_days``.
        """
        return self.prepared.recall(*TRADE_FACTS) if self.prepared else {}
