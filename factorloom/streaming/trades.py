"""Streaming jobs for the trade feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import formulas
from factorloom.functions.dates import hour_start
from factorloom.functions.numeric import snap_to_zero
from factorloom.jobs import upserts
from factorloom.operators.asof import (
    prune_intervals,
    join_intervals,
    build_monthly_intervals,
)
from factorloom.operators.dedupe import keep_last
from factorloom.operators.reshape import union_all
from factorloom.plans import trades
from factorloom.plans.calendar import with_open_flag
from factorloom.plans.flow import PanelFlow
from factorloom.sources.schemas import (
    DAILY_TRADES,
    STOCK_KEY,
    STOCK_DAY_KEY,
    TRADE_VERSION_KEY,
)
from factorloom.sources.scratch import materialize
from factorloom.sources.store import Snapshot, Update
from factorloom.streaming.base import StreamJob


class TradeJob(StreamJob):
    """Base class for trade feed jobs. The calendar is materialized once and reused across batches."""

    feeds = (DAILY_TRADES,)

    @cached_property
    def calendar(self) -> DataFrame:
        return materialize(self.flow.calendar)

    def usable_trades(self) -> DataFrame:
        """Filter the feed to trading days within the sample years."""
        return trades.clean_trades(
            self.flow.data[DAILY_TRADES], self.calendar, self.flow.config
        )

    def unseen_versions(
        self, update: Update, tables: Sequence[str], batch_df: DataFrame
    ) -> DataFrame:
        """Return the distinct trade versions in ``batch_df`` that are not yet in ``tables``.

        Streaming deduplication would keep every key in state forever. Duplicates share a trade
        date, so only stored rows for the batch's dates are read, however late the batch arrives.
        Deduplicating after the anti join reuses its partitioning, so the batch is shuffled once.
        """
        update.require("span", self.layout.span)
        if tables[0] not in update:
            return batch_df.distinct()
        existing_df = union_all(
            map(upserts.on_dates_of(update, batch_df, self.layout.span), tables)
        )
        return (
            batch_df.join(existing_df, TRADE_VERSION_KEY, "left_anti")
            .select(*batch_df.columns)
            .distinct()
        )

    def append_by_date(self, update: Update, table: str, df: DataFrame) -> None:
        """Append rows partitioned by trade date, so later batches can look them up by date.

        The input is already shuffled. Yearly partitions are few, so they skip repartitioning.
        """
        span = self.layout.span
        is_yearly = self.layout.span == upserts.BY_YEAR
        update.append(
            table, df, upserts.trade_partition(span), ["trade_date"], in_place=is_yearly
        )


class TradeIngest(TradeJob):
    """Ingests deduplicated stock-day versions and quarantines rows that the panel cannot use."""

    def stream(self) -> DataFrame:
        status = (
            F.when(~trades.in_sample(self.flow.config), "out_of_sample")
            .when(F.col("is_open"), "accepted")
            .otherwise("closed_day")
        )
        flagged_df = with_open_flag(self.flow.data[DAILY_TRADES], self.calendar)
        return flagged_df.withColumn("status", status).drop("is_open")

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        new_versions_df = materialize(
            self.unseen_versions(update, ["accepted", "quarantine"], batch_df)
        )
        is_accepted = F.col("status") == "accepted"
        self.append_by_date(update, "accepted", new_versions_df.filter(is_accepted))
        self.append_by_date(update, "quarantine", new_versions_df.filter(~is_accepted))

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("accepted").unionByName(snapshot.read("quarantine"))


class MarketTotals(TradeJob):
    """Computes daily market totals and breadth from the latest version of each stock-day.

    Each batch upserts its trade versions and recomputes totals for the affected dates only.
    """

    def stream(self) -> DataFrame:
        value_cols = [
            "ret",
            "traded_value",
            formulas.total_market_cap().alias("total_cap"),
        ]
        return self.usable_trades().select(*TRADE_VERSION_KEY, *value_cols)

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        upserts.merge_latest_trades(update, batch_df, self.layout.span)
        read_affected_dates = upserts.on_dates_of(update, batch_df, self.layout.span)
        totals_df = (
            upserts.newest_versions(read_affected_dates(upserts.LATEST_TRADES))
            .groupBy("trade_date")
            .agg(
                F.count("*").alias("n_stocks"),
                F.count_if(F.col("ret") > 0).alias("n_up"),
                F.count_if(F.col("ret") < 0).alias("n_down"),
                F.sum("traded_value").alias("traded_value"),
                F.sum("total_cap").alias("total_cap"),
            )
            .withColumn("version", F.lit(update.manifest["version"]))
        )
        update.append("totals", totals_df, combine=self._newest)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return self._newest(snapshot.read("totals")).drop("version")

    @staticmethod
    def _newest(totals_df: DataFrame) -> DataFrame:
        return keep_last(totals_df, ["trade_date"], "version")


class DeliveryMonitor(TradeJob):
    """Counts total rows, late rows and null returns per delivery hour."""

    def stream(self) -> DataFrame:
        delay_days = F.datediff(F.to_date("received_at"), "trade_date")
        return self.flow.data[DAILY_TRADES].select(
            hour_start("received_at").alias("hour_start"),
            F.lit(1).cast("bigint").alias("n_rows"),
            (delay_days > 0).cast("bigint").alias("n_late"),
            F.isnull("ret").cast("bigint").alias("n_no_return"),
            delay_days.alias("max_delay"),
        )

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        update.merge("hours", batch_df, F.year("hour_start"), self._add_up)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("hours")

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        counts = [
            F.sum(name).alias(name) for name in ("n_rows", "n_late", "n_no_return")
        ]
        return df.groupBy("hour_start").agg(
            *counts, F.max("max_delay").alias("max_delay")
        )


class RollingCharacteristics(TradeJob):
    """Computes each stock's rolling volatility, max return and reversal for its next trading day.

    A stock's latest trade date never decreases, so days outside the window can be evicted for good.
    Stored rows hold only the sum and count of returns for each day in the window. These partial
    aggregates are additive, so a batch appends one row per stock without reading existing rows.
    """

    def stream(self) -> DataFrame:
        returns_df = self.usable_trades().filter(F.isnotnull("ret"))
        day_stats = F.struct(
            "trade_date",
            "day_no",
            F.col("ret").alias("total"),
            F.lit(1).cast("bigint").alias("n"),
        )
        numbered_df = returns_df.join(F.broadcast(self.calendar), "trade_date")
        return numbered_df.select(*STOCK_KEY, F.array(day_stats).alias("days"))

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        update.append("stocks", batch_df, combine=self._roll_forward)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return self._roll_forward(snapshot.read("stocks")).drop("days")

    def _roll_forward(self, df: DataFrame) -> DataFrame:
        window_frame = self.flow.config.short_frame
        daily_df = (
            df.select(*STOCK_KEY, F.inline("days"))
            .groupBy(*STOCK_DAY_KEY, "day_no")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .withColumn("last_no", F.max("day_no").over(Window.partitionBy(*STOCK_KEY)))
            .filter(F.col("day_no") > F.col("last_no") - window_frame.size)
        )
        ret = F.col("total") / F.col("n")
        has_min_obs = F.count("*") >= window_frame.min_obs
        return daily_df.groupBy(*STOCK_KEY).agg(
            F.max("trade_date").alias("last_date"),
            F.count("*").cast("int").alias("n_returns"),
            F.when(has_min_obs, snap_to_zero(F.stddev_samp(ret))).alias("volatility"),
            F.when(has_min_obs, F.max(ret)).alias("volatility_max"),
            F.when(has_min_obs, F.product(1 + ret)).alias("reversal"),
            F.collect_list(F.struct("trade_date", "day_no", "total", "n")).alias(
                "days"
            ),
        )


class ValuationRatios(TradeJob):
    """Computes size and valuation ratios for each new trade version, using corrected-mode reports.

    Late rows are joined to the reports in effect on their trade date, not their arrival date.
    """

    @cached_property
    def _reports_in_force(self) -> DataFrame:
        config = self.flow.config.in_mode(corrected=True)
        value_cols = [
            "period_end",
            "recurring_profit",
            "book_equity",
            "cash_end",
            "cash_begin",
        ]
        reports_df = PanelFlow(self.flow.data, config).effective_reports
        events_df = reports_df.select(*STOCK_KEY, "effective_date", *value_cols)
        date_range = config.first_trade_date, config.last_date
        return materialize(
            build_monthly_intervals(events_df, STOCK_KEY, "effective_date", *date_range)
        )

    def stream(self) -> DataFrame:
        return self.usable_trades().select(
            *TRADE_VERSION_KEY, "float_cap_k", "total_cap_k"
        )

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        new_versions_df = self.unseen_versions(update, ["ratios"], batch_df)
        intervals_df = prune_intervals(batch_df, self._reports_in_force, "trade_date")
        ratios = formulas.valuation_terms()
        ratios_df = join_intervals(
            new_versions_df, intervals_df, STOCK_KEY, "trade_date"
        ).withColumns(ratios)
        self.append_by_date(
            update,
            "ratios",
            ratios_df.select(*TRADE_VERSION_KEY, "period_end", *ratios),
        )

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("ratios")
