"""Shared streaming infrastructure: file sources, checkpointing and exactly-once table updates."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.jobs.upserts import BY_YEAR
from factorloom.plans.flow import PanelFlow
from factorloom.session import settings_applied
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import Table
from factorloom.sources.scratch import create_local_dataframe
from factorloom.sources.store import Snapshot, TableStore, Update

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamLayout:
    """Partitioning settings for a job's tables and state, fixed when the job first starts.

    Attributes:
        span: Trade date partition granularity, as a date pattern such as yyyy or yyyy-MM-dd.
        state_partitions: Number of state partitions. Defaults to the session's shuffle partitions.
        busy_stocks: Skewed stocks with so many rows per report that the join must be salted.
        spread: Salt values per join side. Each skewed report is split into ``spread`` squared
            buckets, and each of its rows is replicated to ``spread`` of them.
    """

    span: str = BY_YEAR
    state_partitions: int | None = None
    busy_stocks: tuple[int, ...] = ()
    spread: int = 16


def with_streaming_sources(
    spark: SparkSession,
    static_data: MarketData,
    input_dirs: Mapping[Table, str],
    files_per_batch: int = 1_000,
) -> MarketData:
    """Replace the tables in ``input_dirs`` with Parquet file streams from those directories."""

    def load_table(table: Table) -> DataFrame:
        if table not in input_dirs:
            return static_data[table]
        reader = spark.readStream.schema(table.source_schema).options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            # Moved files keep their modification time, and Spark would otherwise skip old ones.
            maxFileAge="36500d",
        )
        return table.readable(reader.parquet(input_dirs[table]))

    return MarketData(load_table)


class StreamJob(ABC):
    """A streaming job that applies each micro-batch exactly once to the tables under ``job_dir``.

    Spark may replay the last batch after a restart. The batch ID is committed together with its
    rows, so replays can be detected. ``data`` must provide the job's ``feeds`` as streams.
    """

    feeds: tuple[Table, ...]
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        data: MarketData,
        job_dir: str,
        config: PanelConfig = DEFAULT_CONFIG,
        layout: StreamLayout = StreamLayout(),
    ) -> None:
        self.flow = PanelFlow(data, config)
        self.layout = layout
        self._spark = spark
        self._progress = f"{job_dir}/progress"
        self._store = TableStore(spark, f"{job_dir}/tables")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def present(self, snapshot: Snapshot) -> DataFrame:
        """Build the job's result from a snapshot of its tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. '1 minute'), or run until caught up if None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream().writeStream.outputMode(self.output_mode).trigger(**trigger)
        )
        return writer.foreachBatch(self.process).start(
            checkpointLocation=self._progress
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result, which is empty if none has arrived."""
        self.start().awaitTermination()
        if not self._store.current().has_applied("stream"):
            with self._store.update() as update:
                self.absorb(
                    update,
                    create_local_dataframe(
                        self._spark, [], self.stream().schema.toDDL()
                    ),
                )
        return self.result()

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.present(self._store.current())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch in a single commit, skipping it if already applied."""
        if self._store.current().has_applied("stream", batch_id):
            _log.info("batch %d was already stored", batch_id)
            return
        with self._store.update("stream", batch_id) as update:
            self.absorb(update, batch_df)


class StatefulJob(StreamJob):
    """A job that uses Spark's state store for streaming aggregations or joins."""

    def state_settings(self) -> dict[str, str]:
        """Return the query's state store settings, which are fixed after the first start."""
        store_prefix = "spark.sql.streaming.stateStore"
        partitions_key = "spark.sql.shuffle.partitions"
        return {
            # State is unbounded without a watermark, so keep it on disk instead of on the heap.
            f"{store_prefix}.providerClass": _ROCKSDB_PROVIDER,
            f"{store_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
            partitions_key: str(
                self.layout.state_partitions or self._spark.conf.get(partitions_key)
            ),
        }

    def start(self, interval: str | None = None) -> StreamingQuery:
        # A streaming query copies the session configuration at startup.
        with settings_applied(self._spark, self.state_settings()):
            return super().start(interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so do it exactly once, even for a replay.
        batch_df.persist().count()
        try:
            super().process(batch_df, batch_id)
        finally:
            batch_df.unpersist()
