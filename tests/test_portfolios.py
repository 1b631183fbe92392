"""Test backtesting, the GRS joint alpha test, earnings surprises and the minimum-variance portfolio."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from factorloom.models.minimum_variance import compute_min_variance_weights
from factorloom.models.queries import minimum_variance_portfolio
from factorloom.research import queries
from factorloom.research.backtest import backtest
from factorloom.research.factors import FACTORS
from factorloom.research.joint_alphas import (
    MODELS,
    grs_test,
    f_survival_function,
    joint_alpha_tests,
)
from factorloom.research.surprises import compute_earnings_surprises
from factorloom.sources.scratch import create_local_dataframe
from tests.compare import extract_years

DAILY_FACTORS_SCHEMA = "trade_date date, mkt double, smb double, vmg double, pmo double"
SPREADS_SCHEMA = "month_start date, characteristic string, spread double"
RATES_SCHEMA = "seq bigint, day date, rate double"


def test_backtest_handles_weight_drift_total_loss_and_empty_month(spark):
    days = [
        date(2020, m, d)
        for m, d in [(1, 6), (2, 3), (2, 4), (3, 2), (3, 3), (4, 1), (5, 4)]
    ]
    holdings = [(1, 1, 100), (2, 1, 300), (3, 1, None), (1, 2, 50), (2, 4, 10)]
    members = create_local_dataframe(
        spark,
        [
            (stock, date(2020, month, 1), size, "ep", 1)
            for stock, month, size in holdings
        ],
        "stock_id bigint, month_start date, size double, characteristic string, quintile int",
    )
    return_rows = [
        (1, days[1], 1.0),
        (2, days[1], None),
        (2, days[2], -0.5),
        (1, days[3], -7.0),
    ]
    returns = create_local_dataframe(
        spark, return_rows, "stock_id bigint, trade_date date, ret double"
    )
    calendar = create_local_dataframe(spark, zip(days), "trade_date date")
    rows = (
        backtest(members, returns, calendar, date(2020, 12, 31))
        .orderBy("trade_date")
        .collect()
    )

    assert [row.gross_ret for row in rows] == approx([0.25, -0.3, -1, 0, 0, 0])
    # The positions end February worth 200 and 150; March rebalances entirely into stock 1.
    assert [row.traded for row in rows] == approx([1, 0, 2 * 150 / 350, 0, 0, 1])
    assert [row.nav for row in rows] == approx([1.24875, 0.874125, 0, 0, 0, 0])
    assert [row.drawdown for row in rows] == approx([0, 0.3, 1, 1, 1, 1])
    assert rows[-1].net_ret == approx(-0.001)


def test_earnings_surprise_requires_four_prior_changes_with_sufficient_variance(spark):
    quarters = pd.date_range("2018", periods=9, freq="QE").date
    histories = {1: [0, 0, 0, 0, 10, 10, 30, 30, 70], 2: [0, 0, 0, 0, 1, 1, 2, 2, 70]}
    rows = [
        (stock, *pair)
        for stock, history in histories.items()
        for pair in zip(quarters, history)
    ]
    profits = create_local_dataframe(
        spark, rows, "stock_id bigint, period_end date, quarter_profit double"
    )
    assert compute_earnings_surprises(profits).collect() == [
        (1, quarters[8], approx(60 / math.sqrt(400 / 3)))
    ]


@pytest.mark.parametrize("value", [0, 0.01, 1, 3.5, 80, 1e6])
def test_f_survival_function_matches_closed_forms(value):
    assert f_survival_function(value, 2, 37) == approx(
        (1 + 2 * value / 37) ** -18.5, rel=1e-10, abs=0
    )
    assert f_survival_function(value, 1, 1) == approx(
        1 - 2 / math.pi * math.atan(math.sqrt(value)), rel=1e-10
    )


def squared_sharpe(returns):
    return returns.mean(axis=0) @ np.linalg.solve(
        np.cov(returns.T, bias=True), returns.mean(axis=0)
    )


def test_grs_statistic_matches_sharpe_ratio_formula(spark):
    rng = np.random.default_rng(3)
    months = pd.date_range("2020-01", periods=31, freq="MS")
    factors = rng.normal(0.01, 0.03, (30, 4))
    returns = rng.normal(0.01, 0.03, (30, 3))
    daily = create_local_dataframe(
        spark,
        [(m, *row) for m, row in zip(months.date[1:], factors)],
        DAILY_FACTORS_SCHEMA,
    )
    spread_rows = [
        (m, *pair) for m, row in zip(months.date, returns) for pair in zip("abc", row)
    ]
    # There is no risk-free rate before March 11; the revised rate is forward-filled from then on.
    rate_date = date(2020, 3, 11)
    rates = create_local_dataframe(
        spark,
        [(1, rate_date, 0.5), (2, rate_date, 1e-4), (3, rate_date, None)],
        RATES_SCHEMA,
    )
    factors[:, 0] -= 1.0001 ** np.array([0, 21, *months.days_in_month[3:]]) - 1

    result = joint_alpha_tests(
        create_local_dataframe(spark, spread_rows[:-1], SPREADS_SCHEMA),
        daily,
        daily,
        rates,
    ).collect()
    for row, (model, factor_names) in zip(result, MODELS.items(), strict=True):
        model_factors = factors[:-1, : len(factor_names)]
        k = len(factor_names)
        gain = (1 + squared_sharpe(np.hstack([model_factors, returns[:-1]]))) / (
            1 + squared_sharpe(model_factors)
        ) - 1
        assert (row.model, row.n_portfolios, row.n_months) == (model, 3, 29)
        assert row.f_stat == approx((26 - k) / 3 * gain)
        assert row.p_value == approx(f_survival_function(row.f_stat, 3, 26 - k))


def test_grs_returns_nulls_for_insufficient_or_collinear_data(spark):
    spreads, daily, rates = (
        create_local_dataframe(spark, [], s)
        for s in (SPREADS_SCHEMA, DAILY_FACTORS_SCHEMA, RATES_SCHEMA)
    )
    result = joint_alpha_tests(spreads, daily, daily, rates).collect()
    assert result == [(model, 0, 0, None, None, None) for model in MODELS]
    returns = np.random.default_rng(0).normal(size=(20, 4))
    assert grs_test(returns[:, [0, 0]], returns[:, 1:]) == (None, None, None)
    assert grs_test(returns[:4, :1], returns[:4, 1:]) == (None, None, None)


def test_grs_returns_valid_p_values_for_sample_market(vendor):
    result = vendor.run(queries.factor_model_test).to_pandas()
    assert list(result.n_portfolios) == [15, 15] and result.p_value.between(0, 1).all()


def assert_minimum_variance(result, loadings, factor_returns):
    stocks = result.merge(loadings, on=["year", "stock_id"])
    assert len(stocks) == len(result) > 0
    for year, portfolio in stocks.groupby("year"):
        daily_factors = factor_returns[
            extract_years(factor_returns.trade_date) == year
        ][FACTORS].dropna()
        betas = portfolio[[f"beta_{name}" for name in FACTORS]].to_numpy()
        weights = portfolio.weight.to_numpy()
        covariance = betas @ daily_factors.cov().to_numpy() @ betas.T + np.diag(
            portfolio.residual_sd**2
        )
        variance = weights @ covariance @ weights
        portfolio_betas = covariance @ weights / variance
        assert weights.min() >= 0 and weights.sum() == approx(1)
        assert (
            portfolio_betas[weights > 0] == approx(1)
            and portfolio_betas.min() > 1 - 1e-7
        )
        assert portfolio.portfolio_beta.to_numpy() == approx(portfolio_betas)
        assert portfolio.stock_sd.to_numpy() ** 2 == approx(np.diag(covariance))
        assert portfolio.portfolio_sd.to_numpy() ** 2 == approx(variance)


def test_min_variance_portfolio_satisfies_optimality_conditions(market):
    result = market.run(minimum_variance_portfolio).to_pandas()
    loadings = (
        market.run(queries.stock_factor_loadings).to_pandas().query("residual_sd > 0")
    )
    assert_minimum_variance(result, loadings, market.frame("three_factor_returns"))
    universe = market.frame("investable_universe").query("investable").itertuples()
    december_universe = {
        (row.month_start.year, row.stock_id)
        for row in universe
        if row.month_start.month == 12
    }
    assert set(zip(result.year, result.stock_id)) == december_universe & set(
        zip(loadings.year, loadings.stock_id)
    )


def test_min_variance_weights_are_sparse_for_large_market(spark):
    rng, n = np.random.default_rng(4), 1_500
    loadings = pd.DataFrame(
        rng.normal([1, 0, 0], 0.3, (n, 3)), columns=[f"beta_{f}" for f in FACTORS]
    )
    loadings = loadings.assign(
        stock_id=range(n), year=2020, residual_sd=rng.uniform(1e-3, 0.03, n)
    )
    factor_returns = pd.DataFrame(rng.normal(0, 0.02, (200, 3)), columns=FACTORS)
    factor_returns["trade_date"] = pd.date_range("2020", periods=200).date
    universe = loadings[["stock_id"]].assign(
        month_start=date(2020, 12, 1), investable=True
    )
    inputs = [
        spark.createDataFrame(table) for table in (loadings, universe, factor_returns)
    ]
    result = compute_min_variance_weights(*inputs).toArrow().to_pandas()
    assert_minimum_variance(result, loadings, factor_returns)
    assert (result.weight > 0).sum() < n / 10
    with pytest.raises(RuntimeError, match="did not converge"):
        compute_min_variance_weights(*inputs, max_steps=1)
