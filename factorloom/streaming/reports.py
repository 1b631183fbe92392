"""Streaming jobs for the announcement and statement feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import filing_deadline
from factorloom.plans.statements import filter_consolidated
from factorloom.sources.schemas import (
    ANNOUNCEMENTS,
    INCOME_STATEMENTS,
    REPORT_KEY,
    STOCK_KEY,
)
from factorloom.sources.store import Snapshot, Update
from factorloom.streaming.base import StatefulJob


class LatestReport(StatefulJob):
    """Tracks each stock's latest announced report. Late-arriving older periods never replace it."""

    feeds = (ANNOUNCEMENTS,)
    output_mode = "update"

    def stream(self) -> DataFrame:
        # The max of this struct selects the latest period, breaking ties by earliest exported row.
        report = F.struct(
            "period_end", F.bitwise_not("seq").alias("priority"), "reported_date"
        )
        by_stock = self.flow.data[ANNOUNCEMENTS].groupBy(*STOCK_KEY)
        n_periods = F.size(F.collect_set("period_end")).cast("bigint")
        return by_stock.agg(F.max(report).alias("newest"), n_periods.alias("n_periods"))

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        update.append("stocks", batch_df, combine=self._most_advanced)

    def present(self, snapshot: Snapshot) -> DataFrame:
        period_end = F.col("newest.period_end")
        announce_date = F.coalesce("newest.reported_date", filing_deadline(period_end))
        latest_df = self._most_advanced(snapshot.read("stocks"))
        return latest_df.select(
            *STOCK_KEY, period_end, announce_date.alias("announce_date"), "n_periods"
        )

    @staticmethod
    def _most_advanced(df: DataFrame) -> DataFrame:
        return df.groupBy(*STOCK_KEY).agg(
            *(F.max(c).alias(c) for c in ("newest", "n_periods"))
        )


class ReportMatching(StatefulJob):
    """Joins dated announcements to consolidated income statements, regardless of arrival order.

    Adaptive execution cannot split skewed keys in a stateful join, so reports of
    ``layout.busy_stocks`` are salted in two dimensions. Each announcement is replicated across one
    row of the salt grid and each statement across one column, so every pair matches exactly once.
    Rows of other stocks are not replicated.
    """

    feeds = (ANNOUNCEMENTS, INCOME_STATEMENTS)

    def stream(self) -> DataFrame:
        dated_df = self.flow.data[ANNOUNCEMENTS].filter(F.isnotnull("reported_date"))
        income_df = filter_consolidated(self.flow.data[INCOME_STATEMENTS])
        announcements_df = self._on_grid(
            dated_df, "announcement_seq", "reported_date", "row", "column"
        )
        statements_df = self._on_grid(
            income_df, "statement_seq", "net_profit", "column", "row"
        )
        return announcements_df.join(
            statements_df, [*REPORT_KEY, "row", "column"]
        ).select(
            "announcement_seq",
            "statement_seq",
            *REPORT_KEY,
            "reported_date",
            "net_profit",
        )

    def _on_grid(
        self,
        df: DataFrame,
        seq_alias: str,
        value_col: str,
        hashed_salt_col: str,
        exploded_salt_col: str,
    ) -> DataFrame:
        is_skewed = F.col("stock_id").isin(list(self.layout.busy_stocks))
        n_salts = F.when(is_skewed, self.layout.spread).otherwise(1)
        return df.select(
            *REPORT_KEY,
            F.col("seq").alias(seq_alias),
            value_col,
            F.pmod(F.hash("seq"), n_salts).alias(hashed_salt_col),
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias(exploded_salt_col),
        )

    def absorb(self, update: Update, batch_df: DataFrame) -> None:
        update.require(
            "spread", f"{self.layout.spread} for {sorted(self.layout.busy_stocks)}"
        )
        update.append("pairs", batch_df)

    def present(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read("pairs")
