"""Intermediate DataFrames shared by the research queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.groups import GroupStrategy, choose_group_strategy
from factorloom.plans import daily
from factorloom.plans.flow import PanelFlow
from factorloom.research import factors, market, monthly, portfolios, scores
from factorloom.sources.schemas import DAILY_TRADES
from factorloom.sources.scratch import materialize


class ResearchFlow(PanelFlow):
    """Extends ``PanelFlow`` with monthly sorts and factor returns built on the daily panel."""

    @cached_property
    def cross_sections(self) -> GroupStrategy:
        """The execution strategy for cross-sectional operations, chosen by stock count."""
        n_stocks = self.data.trade_facts.get("n_stocks")
        if n_stocks is None:
            n_stocks = (
                self.data[DAILY_TRADES]
                .agg(F.approx_count_distinct("stock_id"))
                .first()[0]
            )
        return choose_group_strategy(n_stocks, self.config.max_group_rows)

    @cached_property
    def returns(self) -> DataFrame:
        """Daily stock returns, materialized for queries that aggregate them and join back."""
        return materialize(market.daily_returns(self.stock_days))

    @cached_property
    def market(self) -> DataFrame:
        """Daily market returns."""
        return market.market_series(self.returns)

    @cached_property
    def month_ends(self) -> DataFrame:
        """Month-end characteristics with next month's return."""
        return materialize(monthly.to_month_ends(self.latest_panel))

    @cached_property
    def universe(self) -> DataFrame:
        """All stock-months with an ``investable`` flag."""
        return monthly.mark_investable(self.returns, self.calendar, self.cross_sections)

    @cached_property
    def values(self) -> DataFrame:
        """Month-end characteristics in long format."""
        return scores.unpivot_characteristics(self.month_ends)

    @cached_property
    def standardized(self) -> DataFrame:
        """Long-format characteristics with clipped values, z-scores and rank scores."""
        return scores.standardize(self.values, self.cross_sections)

    @cached_property
    def quintiles(self) -> DataFrame:
        """Long-format characteristics with each stock's quintile."""
        return portfolios.assign_quintiles(self.values, self.cross_sections)

    @cached_property
    def spreads(self) -> DataFrame:
        """Monthly long-short returns: top quintile minus bottom quintile."""
        return portfolios.long_short_spreads(
            portfolios.quintile_returns(self.quintiles)
        )

    @cached_property
    def value_portfolios(self) -> DataFrame:
        """Investable stocks double-sorted on size and earnings yield, computing only those two."""
        inputs = (
            self.returns.repartition(self.day_buckets, "stock_id"),
            self.effective_reports,
        )
        report_values = daily.with_report_values(*inputs, self.config, self.day_buckets)
        valuations = factors.month_end_valuations(self._without_warm_up(report_values))
        investable = self.universe.filter(F.col("investable"))
        stocks = valuations.join(investable, monthly.STOCK_MONTH_KEY, "left_semi")
        return factors.double_sort(stocks, self.cross_sections, "ep")

    @cached_property
    def factor_returns(self) -> DataFrame:
        """Market, size and value factor returns, one row per trading day."""
        portfolio_returns = factors.portfolio_returns(
            self.value_portfolios, self.returns
        )
        return factors.size_value_factors(portfolio_returns)

    @cached_property
    def turnover_factor_returns(self) -> DataFrame:
        """Daily turnover factor returns, which require abnormal turnover from corrected mode."""
        corrected_config = self.config.in_mode(corrected=True)
        rolling_values = daily.with_rolling_values(
            self.stock_days, self.trade_axis, corrected_config
        )
        investable = self.universe.filter(F.col("investable"))
        stocks = investable.join(
            factors.month_end_turnover(rolling_values), monthly.STOCK_MONTH_KEY
        )
        constituents = factors.double_sort(
            stocks, self.cross_sections, "abnormal_turnover"
        )
        return factors.turnover_factor(
            factors.portfolio_returns(constituents, self.returns)
        )

    @cached_property
    def event_returns(self) -> DataFrame:
        """Abnormal stock returns around each report that has an announcement date."""
        return_series = self.returns, self.market
        return market.event_returns(
            self.announced, *return_series, self.calendar, self.config
        )
