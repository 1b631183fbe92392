"""The end-to-end pipeline from the vendor tables to the panel, exposed as named steps."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.operators.balance import KeyProfile
from factorloom.operators.buckets import Buckets
from factorloom.operators.groups import GroupStrategy, choose_group_strategy
from factorloom.plans import daily, reports, statements, trades
from factorloom.plans.announcements import assign_publication_dates
from factorloom.plans.as_published import reports_as_published
from factorloom.plans.calendar import trading_days
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import ANNOUNCEMENTS, DAILY_TRADES, MARKET_CALENDAR
from factorloom.sources.scratch import materialize


class PanelFlow:
    """Exposes each step of the panel pipeline as a lazily built, cached property.

    Accessing a step builds only that step and its dependencies. Size statistics and stock-days are
    reused if they were stored during table preparation, and are computed otherwise.
    """

    def __init__(self, data: MarketData, config: PanelConfig = DEFAULT_CONFIG) -> None:
        self.data = data
        self.config = config

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, config: PanelConfig = DEFAULT_CONFIG
    ) -> Self:
        """Create a flow from a directory of typed Parquet tables."""
        return cls(MarketData.from_tables(spark, data_dir), config)

    @cached_property
    def calendar(self) -> DataFrame:
        """The trading calendar, with sequential day numbers."""
        return trading_days(self.data[MARKET_CALENDAR], self.config.markets)

    @cached_property
    def announced(self) -> DataFrame:
        """Every announced report with its publication date."""
        return assign_publication_dates(self.data[ANNOUNCEMENTS])

    @cached_property
    def amount_tables(self) -> list[DataFrame]:
        """The valid rows of the four financial statement tables and the indicators table."""
        return statements.amount_tables(self.data)

    @cached_property
    def longest_history(self) -> float:
        """The maximum number of report variants per stock."""
        stored_max = self.data.statement_facts.get("longest_history")
        return (
            statements.longest_history(self.amount_tables)
            if stored_max is None
            else stored_max
        )

    @cached_property
    def histories(self) -> GroupStrategy:
        """The group strategy for processing each stock's statement rows."""
        return choose_group_strategy(self.longest_history, self.config.max_group_rows)

    @cached_property
    def assembled(self) -> DataFrame:
        """All variants of the sample's announced reports, before imputation."""
        return self._assemble(self.amount_tables, self.histories)

    @cached_property
    def imputed(self) -> DataFrame:
        """The variants that are complete once missing amounts are imputed."""
        return statements.impute(self.assembled, self.histories)

    @cached_property
    def essential_variants(self) -> tuple[DataFrame, GroupStrategy]:
        """The subset of ``assembled`` required for the factors, and its group strategy.

        Duplicates are compacted if any stock's history exceeds ``max_group_rows``, which usually
        brings every history back under the limit.
        """
        tables = self.amount_tables
        strategy = self.histories
        max_rows = self.config.max_group_rows
        if self.longest_history > max_rows:
            tables = statements.compact_duplicates(tables, strategy)
            strategy = choose_group_strategy(
                statements.longest_history(tables), max_rows
            )
        return (
            statements.count_variants(self._assemble(tables, strategy), strategy),
            strategy,
        )

    @cached_property
    def periods(self) -> DataFrame:
        """One row per stock and period, with lags and the result of the publication order check."""
        imputed = statements.impute(*self.essential_variants)
        periods = materialize(reports.collapse_variants(imputed))
        lagged = reports.with_lags(periods, reports.build_period_axis(periods))
        return reports.mark_publication_order(lagged)

    @cached_property
    def published(self) -> DataFrame:
        """Amounts and lags of the reports that pass the publication order check."""
        if self.config.corrected:
            variants, strategy = self.essential_variants
            return reports_as_published(materialize(variants), strategy)
        return self.periods.filter(F.col("counts"))

    @cached_property
    def factors(self) -> DataFrame:
        """The quarterly factors computed from ``published``."""
        return reports.compute_factors(self.published, self.config.first_report_year)

    @cached_property
    def effective_reports(self) -> DataFrame:
        """The quarterly factors by the trading day on which they take effect."""
        return reports.select_effective_reports(self.factors, self.calendar)

    @cached_property
    def trades(self) -> DataFrame:
        """The cleaned trade rows, including warm-up years and duplicates."""
        return trades.clean_trades(self.data[DAILY_TRADES], self.calendar, self.config)

    @cached_property
    def trade_buckets(self) -> Buckets:
        """The layout for bucketing trades by stock, computed from two of their columns."""
        sample_trades = self.data[DAILY_TRADES].filter(trades.in_sample(self.config))
        buckets = trades.stock_buckets(sample_trades, self.config)
        return replace(buckets, n=self.stock_buckets or buckets.n)

    @cached_property
    def stock_days(self) -> DataFrame:
        """One row per stock and date, with the latest values and the means across all versions."""
        if not self.stock_buckets:
            return trades.to_bucketed_stock_days(self.trades, self.trade_buckets)
        stored_days = self.data.prepared.read_buckets(
            self.data.trade_facts["stock_days"]
        )
        return trades.clean_trades(stored_days, self.calendar, self.config).drop("year")

    @cached_property
    def stock_buckets(self) -> int | None:
        """The bucket count of the stored stock-days, or None if they are not stored."""
        return self.data.trade_facts.get("stock_days", {}).get("n")

    @cached_property
    def day_buckets(self) -> int:
        """The bucket count of ``stock_days``, whether stored or computed."""
        return self.stock_buckets or self.trade_buckets.n

    @cached_property
    def trade_axis(self) -> DataFrame:
        """The time axis whose slots define the rolling windows."""
        if self.stock_buckets:
            return trades.build_day_axis(self.stock_days)
        return trades.trade_axis(self.trades)

    @cached_property
    def report_values(self) -> DataFrame:
        """The stock-days with the report values in effect on each date."""
        inputs = self.stock_days, self.effective_reports
        return daily.with_report_values(*inputs, self.config, self.day_buckets)

    @cached_property
    def rolling_values(self) -> DataFrame:
        """The stock-days with their rolling characteristics. Does not read report data."""
        return daily.with_rolling_values(self.stock_days, self.trade_axis, self.config)

    @cached_property
    def day_values(self) -> DataFrame:
        """The stock-days of the output years with both report and rolling values."""
        inputs = self.stock_days, self.effective_reports, self.trade_axis
        days = daily.with_all_values(*inputs, self.config, self.day_buckets)
        return self._without_warm_up(days)

    @cached_property
    def panel_keys(self) -> KeyProfile:
        """The panel's key distribution, computed from two columns of the trades."""
        rows = self._without_warm_up(
            self.data[DAILY_TRADES].filter(trades.in_sample(self.config))
        )
        stats = self.data.trade_facts
        return daily.profile_trade_keys(
            rows, stats.get("n_rows"), stats.get("busiest_day")
        )

    @cached_property
    def panel(self) -> DataFrame:
        """The panel: every trade row of the output years with all characteristics."""
        inputs = self.trades, self.effective_reports, self.trade_axis
        stored_days = self.stock_days if self.stock_buckets else None
        panel = daily.build_panel_by_stock(
            *inputs, self.config, self.trade_buckets, stored_days
        )
        return self._without_warm_up(panel)

    @cached_property
    def latest_panel(self) -> DataFrame:
        """The characteristics of each stock-day's latest version. Avoids the full panel's join."""
        return self.day_values.withColumns(daily.same_day_exprs(self.config))

    def _assemble(self, tables: list[DataFrame], strategy: GroupStrategy) -> DataFrame:
        in_sample = F.col("period_end").between(
            self.config.first_period, self.config.last_period
        )
        return statements.join_statements(
            self.announced.filter(in_sample), tables, strategy
        )

    def _without_warm_up(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("trade_date") >= self.config.first_output_date)
