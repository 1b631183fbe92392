"""Query entry points that build each research table from a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.operators.trimming import trim_outliers
from factorloom.plans.announcements import build_validity_intervals
from factorloom.plans.statements import compute_trailing_profits
from factorloom.research import market, monthly, portfolios, pricing, scores
from factorloom.research.backtest import backtest
from factorloom.research.flow import ResearchFlow
from factorloom.research.joint_alphas import joint_alpha_tests
from factorloom.research.signal_search import (
    build_accounting_signals,
    evaluate_signals,
    get_latest_amounts,
)
from factorloom.research.surprises import (
    compute_earnings_surprises,
    estimate_price_responses,
)
from factorloom.sources.schemas import INCOME_STATEMENTS, RISK_FREE_RATES
from factorloom.sources.scratch import materialize


def monthly_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compound daily returns by stock and calendar month."""
    return monthly.compound_monthly_returns(
        ResearchFlow.open(spark, folder, config).stock_days
    )


def market_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the equal-weighted and value-weighted market return for each trading day."""
    flow = ResearchFlow.open(spark, folder, config)
    return market.market_series(market.daily_returns(flow.stock_days))


def month_end_panel(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return month-end characteristics with the next month's return."""
    return monthly.to_month_ends(ResearchFlow.open(spark, folder, config).latest_panel)


def investable_universe(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag each month's investable stocks: regularly traded and not in the smallest 30 percent."""
    flow = ResearchFlow.open(spark, folder, config)
    returns = market.daily_returns(flow.stock_days)
    return monthly.mark_investable(returns, flow.calendar, flow.cross_sections)


def standardized_characteristics(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the winsorized value, z-score and rank score of each month-end characteristic."""
    return ResearchFlow.open(spark, folder, config).standardized.drop(
        "size", "next_ret"
    )


def daily_percentile_ranks(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each stock's daily cross-sectional percentile rank for every characteristic."""
    flow = ResearchFlow.open(spark, folder, config)
    return scores.compute_percentile_ranks(flow.latest_panel, flow.cross_sections)


def size_neutral_characteristics(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly size-neutral scores for all characteristics other than size."""
    flow = ResearchFlow.open(spark, folder, config)
    return scores.neutralize_size(flow.standardized, flow.cross_sections)


def iterative_outlier_trim(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each characteristic's monthly range after iteratively trimming outliers."""
    flow = ResearchFlow.open(spark, folder, config)
    return trim_outliers(
        flow.values,
        flow.cross_sections,
        scores.CROSS_SECTION_KEY,
        "raw_value",
        "stock_id",
    )


def rank_information_coefficients(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each characteristic's monthly rank correlation with next-month returns (rank IC)."""
    flow = ResearchFlow.open(spark, folder, config)
    return scores.compute_information_coefficients(flow.values, flow.cross_sections)


def characteristic_correlations(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the mean cross-sectional correlation of each pair of characteristics."""
    return scores.compute_mean_correlations(
        ResearchFlow.open(spark, folder, config).standardized
    )


def daily_value_screen(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the top ten traded stocks by earnings yield for each trading day."""
    return portfolios.screen_value_stocks(
        ResearchFlow.open(spark, folder, config).latest_panel
    )


def quintile_portfolio_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute next-month returns of quintile portfolios sorted on each characteristic."""
    return portfolios.quintile_returns(
        ResearchFlow.open(spark, folder, config).quintiles
    )


def quintile_transitions(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute month-to-month quintile transitions for each characteristic."""
    flow = ResearchFlow.open(spark, folder, config)
    return portfolios.compute_quintile_transitions(
        flow.quintiles, flow.config.last_date
    )


def long_short_summary(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the return spread between each characteristic's top and bottom quintiles."""
    return portfolios.summarize_spreads(
        ResearchFlow.open(spark, folder, config).spreads
    )


def bootstrap_spread_intervals(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bootstrap a 95 percent confidence interval for each mean long-short return."""
    spreads = ResearchFlow.open(spark, folder, config).spreads
    return portfolios.bootstrap_intervals(portfolios.filter_size_weighted(spreads))


def size_ep_portfolios(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each month's investable stocks to six portfolios by size and earnings yield."""
    constituents = ResearchFlow.open(spark, folder, config).value_portfolios
    return constituents.withColumnRenamed("signal_group", "ep_group")


def three_factor_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the daily market, small-minus-big and value-minus-growth factor returns."""
    return ResearchFlow.open(spark, folder, config).factor_returns


def turnover_factor_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the daily return spread between stocks with low and high abnormal turnover."""
    return ResearchFlow.open(spark, folder, config).turnover_factor_returns


def long_short_alphas(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the three-factor alpha of each characteristic's long-short portfolio."""
    flow = ResearchFlow.open(spark, folder, config)
    return pricing.estimate_alphas(
        portfolios.filter_size_weighted(flow.spreads), flow.factor_returns
    )


def cross_section_regressions(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Regress returns jointly on size, earnings yield, book-to-market and reversal each month."""
    return pricing.estimate_joint_monthly_slopes(
        ResearchFlow.open(spark, folder, config).standardized
    )


def characteristic_premia(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each characteristic's mean monthly premium, accounting for serial correlation."""
    return pricing.estimate_premia(
        ResearchFlow.open(spark, folder, config).standardized
    )


def stock_factor_loadings(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each stock's yearly three-factor loadings and idiosyncratic volatility."""
    flow = ResearchFlow.open(spark, folder, config)
    return pricing.estimate_yearly_loadings(flow.returns, flow.factor_returns)


def rolling_market_beta(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each stock's market beta over a trailing window of 250 trading days."""
    flow = ResearchFlow.open(spark, folder, config)
    return market.rolling_betas(flow.returns, flow.market, flow.config.long_frame)


def announcement_event_returns(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute market-adjusted stock returns before, on and after each report's effective date."""
    return ResearchFlow.open(spark, folder, config).event_returns


def earnings_surprise_response(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the price response to earnings surprises for small-, mid- and large-cap stocks."""
    flow = ResearchFlow.open(spark, folder, config)
    surprises = compute_earnings_surprises(
        compute_trailing_profits(flow.data[INCOME_STATEMENTS])
    )
    return estimate_price_responses(
        surprises, flow.event_returns, flow.universe, flow.cross_sections
    )


def portfolio_backtest(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each quintile portfolio's daily NAV and drawdown, net of monthly rebalancing costs."""
    flow = ResearchFlow.open(spark, folder, config)
    inputs = flow.quintiles, market.daily_returns(flow.stock_days), flow.calendar
    return backtest(*inputs, flow.config.last_date, tasks=flow.day_buckets)


def factor_model_test(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test whether long-short alphas are jointly zero under the three- and four-factor models."""
    flow = ResearchFlow.open(spark, folder, config)
    spreads = portfolios.filter_size_weighted(flow.spreads)
    rates = flow.data[RISK_FREE_RATES]
    return joint_alpha_tests(
        spreads, flow.factor_returns, flow.turnover_factor_returns, rates
    )


def accounting_signal_search(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Test which accounting ratios predict returns, with a multiple-testing correction."""
    flow = ResearchFlow.open(spark, folder, config)
    signals = build_accounting_signals(
        flow.universe.filter("investable"),
        build_validity_intervals(flow.announced, flow.calendar),
        materialize(get_latest_amounts(flow.amount_tables)),
        monthly.compound_monthly_returns(
            flow.returns.withColumnRenamed("ret", "day_ret")
        ),
    )
    return evaluate_signals(signals, flow.cross_sections)
