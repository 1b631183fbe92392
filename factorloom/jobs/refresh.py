"""Incrementally refresh a stored panel as deliveries arrive.

After every delivery the stored panel equals a full rebuild over all deliveries so far. Calculations
only look backward, so each stock has a first *stale* date before which nothing changes. It is the
earliest of:

* the dates of its new trades,
* the effective dates of its added, updated or deleted reports, and
* the dates of new axis slots, which shift the windows of all stocks.

Only rows on or after that date are recomputed. The panel is partitioned by year and stock bucket,
and only partitions containing stale rows or their lookback windows are read or rewritten.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.functions.names import make_unique_name
from factorloom.operators.axis import build_slot_axis
from factorloom.operators.reshape import union_all
from factorloom.plans import daily, trades
from factorloom.plans.flow import PanelFlow
from factorloom.session import run_concurrently
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import (
    DAILY_TRADES,
    MARKET_CALENDAR,
    REPORT_TABLES,
    STOCK_KEY,
    STOCK_DAY_KEY,
)
from factorloom.sources.scratch import broadcast_if_small
from factorloom.sources.store import Snapshot, TableStore

STOCK_BUCKETS = 16

_ARCHIVED_TABLES = (*REPORT_TABLES, MARKET_CALENDAR)
_log = logging.getLogger(__name__)


class StoredPanel:
    """A panel stored under ``root``, with the warm-up years, reports and axis needed to update it.

    The number of ``buckets`` is fixed by the first delivery. More buckets reduce the cost of
    processing late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        config: PanelConfig = DEFAULT_CONFIG,
        buckets: int = STOCK_BUCKETS,
    ) -> None:
        self._spark = spark
        self._store = TableStore(spark, root)
        self._config = config
        self._buckets = buckets

    def read(self) -> DataFrame:
        """Return the panel rows for the configured output years."""
        snapshot = self._store.current()
        years = self._config.output_years
        partitions = [
            key
            for key, (year, _) in _list_partitions(snapshot).items()
            if year in years
        ]
        return snapshot.read("panel", partitions)

    def last_seq(self) -> int:
        """Return the highest archived report ``seq``, or 0. Later restatements must exceed it."""
        snapshot = self._store.current()
        max_seq = (
            snapshot.read("archive").agg(F.max("seq")).first()[0]
            if "archive" in snapshot
            else 0
        )
        return max_seq or 0

    def apply(self, delivery_id: str, delivery: MarketData) -> None:
        """Merge a delivery's new rows into the panel. Reapplying a delivery is a no-op."""
        previous = self._store.current()
        if previous.has_applied(delivery_id):
            _log.info("delivery %s was already applied", delivery_id)
            return
        with self._store.update(delivery_id) as update:
            update.require("config", self._config.fingerprint)
            update.require("buckets", str(self._buckets))
            if "panel" not in previous:
                update.require("bucket_hash", "shuffle")
            bucket = self._bucket(update)
            archive_dfs = [
                delivery[t].withColumn("table", F.lit(t.name)) for t in _ARCHIVED_TABLES
            ]
            archive_changed = update.append(
                "archive", union_all(archive_dfs), F.col("table")
            )
            flow = self._flow(update, delivery[DAILY_TRADES])

            tables = {"parked": self._on_closed_days(flow), "axis": flow.trade_axis}
            if "axis" in previous:
                tables["axis"] = _extend_axis(previous.read("axis"), flow.trade_axis)
            # One irregular period can shift every stock's lags, so rerun the full quarterly flow.
            if archive_changed or "reports" not in previous:
                tables["reports"] = flow.effective_reports
            run_concurrently(
                self._spark,
                lambda name: update.replace(name, tables[name]),
                list(tables),
            )

            reports = update.read("reports")
            axis = update.read("axis")
            if "panel" in previous:
                panel_df = self._refreshed_cells(previous, flow.trades, reports, axis)
            else:
                panel_df = self._panel_rows(flow.trades, reports, axis)
            partition_key = F.concat_ws("-", "year", bucket)
            written_df = update.replace(
                "panel",
                panel_df,
                partition_key,
                STOCK_DAY_KEY,
                _uses_shuffle_hash(update),
            )
            is_effective_date = F.col("effective_date") == F.col("trade_date")
            report_days = written_df.filter(is_effective_date).select(*STOCK_DAY_KEY)
            update.append("report_days", report_days, bucket, combine=_deduplicate)

    def _bucket(self, snapshot: Snapshot) -> Column:
        stock_hash = (
            F.hash("stock_id")
            if _uses_shuffle_hash(snapshot)
            else F.xxhash64("stock_id")
        )
        return F.pmod(stock_hash, F.lit(self._buckets))

    def _flow(self, snapshot: Snapshot, new_trades: DataFrame) -> PanelFlow:
        """Build a flow over all archived reports and only the trades not yet in the panel."""
        tables = {
            t: snapshot.read("archive", [t.name]).select(*t.columns)
            for t in _ARCHIVED_TABLES
        }
        deferred_dfs = [snapshot.read("parked")] if "parked" in snapshot else []
        tables[DAILY_TRADES] = union_all([*deferred_dfs, new_trades])
        return PanelFlow(MarketData(tables.__getitem__), self._config)

    def _on_closed_days(self, flow: PanelFlow) -> DataFrame:
        """Return trades on non-trading days, deferred in case a later calendar adds those days."""
        trades_df = flow.data[DAILY_TRADES].filter(trades.in_sample(self._config))
        open_days = F.broadcast(flow.calendar)
        return trades_df.join(
            open_days, trades_df.trade_date == open_days.trade_date, "left_anti"
        )

    def _refreshed_cells(
        self,
        previous: Snapshot,
        new_trades: DataFrame,
        reports: DataFrame,
        axis: DataFrame,
    ) -> DataFrame:
        """Return all rows of the partitions to overwrite, with stale rows recomputed.

        Covers each bucket containing a stale stock, from the year of its first stale date onward.
        """
        old_slots = _collect_slot_dates(previous.read("axis"))
        new_slots = _collect_slot_dates(axis)
        first_new_slot = _find_first_new_slot(old_slots, new_slots)
        lookback = _max_lookback(new_slots, self._config.longest_reach)
        stale_from_col = make_unique_name(
            "stale_from", previous.read("panel", []).columns
        )
        stale_df = _find_first_stale_dates(
            new_trades, previous.read("reports"), reports
        )
        stale_df = broadcast_if_small(stale_df.toDF(*STOCK_KEY, stale_from_col))
        trade_date = F.col("trade_date")
        stale_from = F.least(stale_from_col, F.lit(first_new_slot).cast("date"))

        stale_dates = dict.fromkeys(
            range(self._buckets) if first_new_slot else (), first_new_slot
        )
        stale_dates |= dict(
            stale_df.groupBy(self._bucket(previous)).agg(F.min(stale_from)).collect()
        )
        _log.info(
            "stale buckets: %d; first new slot: %s", len(stale_dates), first_new_slot
        )

        def read_partitions_since(start_dates: Mapping[int, date]) -> DataFrame:
            partitions = [
                key
                for key, (year, bucket) in _list_partitions(previous).items()
                if bucket in start_dates and year >= start_dates[bucket].year
            ]
            return previous.read("panel", partitions).join(stale_df, STOCK_KEY, "left")

        is_stale = F.coalesce(trade_date >= stale_from, F.lit(False))
        unchanged_df = (
            read_partitions_since(stale_dates).filter(~is_stale).drop(stale_from_col)
        )
        recent_df = read_partitions_since(
            {bucket: start - lookback for bucket, start in stale_dates.items()}
        )
        recompute_col = make_unique_name(
            "redone", [*recent_df.columns, *new_trades.columns]
        )
        history_df = recent_df.filter(
            trade_date >= stale_from - lookback.days
        ).withColumn(recompute_col, is_stale)
        # Report values are forward-filled indefinitely, so include report days before the lookback.
        report_days = previous.read("report_days", stale_dates)
        added_df = new_trades.withColumn(recompute_col, F.lit(True))
        input_df = union_all(
            [added_df, history_df.drop(stale_from_col, *daily.DERIVED), report_days]
        )
        input_df = input_df.withColumn("year", F.year(trade_date))
        recomputed_df = (
            self._panel_rows(input_df, reports, axis)
            .filter(F.col(recompute_col))
            .drop(recompute_col)
        )
        return union_all([recomputed_df, unchanged_df])

    def _panel_rows(
        self, rows: DataFrame, reports: DataFrame, axis: DataFrame
    ) -> DataFrame:
        """Build panel rows with tasks aligned to the storage buckets.

        The task count is a multiple of the bucket count, so each task's stocks share one bucket.
        """
        estimated_buckets = trades.stock_buckets(rows, self._config)
        aligned_buckets = replace(
            estimated_buckets,
            n=math.ceil(estimated_buckets.n / self._buckets) * self._buckets,
        )
        return daily.build_panel_by_stock(
            rows, reports, axis, self._config, aligned_buckets
        )


def _uses_shuffle_hash(snapshot: Snapshot) -> bool:
    """Return whether buckets use Spark's shuffle partitioning hash. Older panels keep xxhash64."""
    return "bucket_hash" in snapshot.manifest["settings"]


def _list_partitions(snapshot: Snapshot) -> dict[str, tuple[int, ...]]:
    """Map each panel partition key to its ``(year, bucket)``."""
    return {
        key: tuple(map(int, key.split("-"))) for key in snapshot.partitions("panel")
    }


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _extend_axis(axis: DataFrame, new_axis: DataFrame) -> DataFrame:
    slot_cols = {name: name for name in axis.columns if name != "trade_date"}
    return build_slot_axis(axis.unionByName(new_axis), "trade_date", **slot_cols)


def _find_first_stale_dates(
    new_trades: DataFrame, old_reports: DataFrame, new_reports: DataFrame
) -> DataFrame:
    """Return each stock's earliest date with a new trade or an added, updated or deleted report."""
    changed_reports = (
        old_reports.unionByName(new_reports)
        .groupBy(*new_reports.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    change_dates = union_all(
        [
            new_trades.select(*STOCK_DAY_KEY),
            changed_reports.select(
                *STOCK_KEY, F.col("effective_date").alias("trade_date")
            ),
        ]
    )
    return change_dates.groupBy(*STOCK_KEY).agg(F.min("trade_date").alias("stale_from"))


def _collect_slot_dates(axis: DataFrame) -> dict[str, list[date]]:
    """Collect the dates of each slot type in ascending order.

    The axis has only one row per trading day, so it is safe to collect to the driver.
    """
    columns = axis.toArrow().sort_by("trade_date").to_pydict()
    days = columns.pop("trade_date")
    return {
        kind: [day for day, slot in zip(days, slots) if slot]
        for kind, slots in columns.items()
    }


def _find_first_new_slot(
    old: dict[str, list[date]], new: dict[str, list[date]]
) -> date | None:
    return min(
        (day for kind in new for day in {*new[kind]} - {*old[kind]}), default=None
    )


def _max_lookback(slots: dict[str, list[date]], lookback_slots: int) -> timedelta:
    """Return the longest time span of any window that looks back ``lookback_slots`` slots."""
    spans = (
        day - days[max(i - lookback_slots, 0)]
        for days in slots.values()
        for i, day in enumerate(days)
    )
    return max(spans, default=timedelta(0))
