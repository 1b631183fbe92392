"""Check the risk model against a reference daily fit, and imputed scores against a benchmark."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from factorloom.models import queries
from factorloom.models.completion import CHARACTERISTIC_NAMES, impute_scores
from factorloom.models.risk_model import FACTORS
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.queries import accounting_signal_search
from factorloom.research.signal_search import adjust_p_values
from tests import made_up
from tests.compare import assert_same_records

STOCK_MONTH_KEY = ["stock_id", "month_start"]


def get_expected_rank_scores(market):
    stock_months = pd.MultiIndex.from_frame(
        market.frame("month_end_panel")[STOCK_MONTH_KEY]
    )
    long = market.frame("standardized_characteristics")
    wide = long.pivot(
        index=STOCK_MONTH_KEY, columns="characteristic", values="rank_score"
    )
    return wide.reindex(index=stock_months, columns=CHARACTERISTICS)


def to_month_ordinals(dates):
    return pd.PeriodIndex(pd.to_datetime(dates), freq="M").asi8


def test_risk_model_matches_reference_fit(market, tmp_path):
    exposures = (
        get_expected_rank_scores(market).fillna(0).assign(constant=1.0).reset_index()
    )
    exposures["month"] = to_month_ordinals(exposures.month_start)
    daily_returns = market.frame("stock_day_means").dropna(subset="ret").copy()
    daily_returns["month"] = to_month_ordinals(daily_returns.trade_date) - 1
    joined = daily_returns.merge(exposures, on=["stock_id", "month"])
    coefs, penalty = {}, np.diag([0] + [0.01] * 15)
    all_x = joined[FACTORS].to_numpy()
    all_y = joined.ret.to_numpy()
    for day, row_indices in sorted(joined.groupby("trade_date").indices.items()):
        x, y = all_x[row_indices], all_y[row_indices]
        coefs[day] = np.linalg.solve(x.T @ x / len(y) + penalty, x.T @ y / len(y))
    factor_returns = pd.DataFrame.from_dict(coefs, orient="index", columns=FACTORS)
    joined["residual"] = all_y - (
        all_x * factor_returns.loc[joined.trade_date].to_numpy()
    ).sum(axis=1)
    residuals = joined.pivot(index="trade_date", columns="stock_id", values="residual")

    expected = []
    covariances = {}
    fit_months = to_month_ordinals(factor_returns.index)
    for (month, month_start), stocks in exposures.groupby(["month", "month_start"]):
        window = factor_returns[fit_months <= month].tail(250)
        window_resid = residuals.reindex(index=window.index, columns=stocks.stock_id)
        covariances[month_start] = window.cov() if len(window) > 1 else None
        for stock, x, n, sd in zip(
            window_resid,
            stocks[FACTORS].to_numpy(),
            window_resid.count(),
            window_resid.std(),
        ):
            risks = [None] * 3
            if n >= 120:
                factor_risk = np.sqrt(x @ covariances[month_start].to_numpy() @ x)
                risks = [
                    risk * (risk >= 1e-9)
                    for risk in (factor_risk, sd, np.hypot(factor_risk, sd))
                ]
            expected.append((stock, month_start, n, *risks))
    actual = market.run(partial(queries.characteristic_risk_model, output=tmp_path))
    assert_same_records(actual, expected)

    stored_returns = (
        pd.read_parquet(tmp_path / "factor_returns")
        .set_index("trade_date")
        .sort_index()
    )
    np.testing.assert_allclose(stored_returns, factor_returns, atol=1e-12)
    stored_covariances = pd.read_parquet(tmp_path / "factor_covariances")
    latest = stored_covariances[stored_covariances.month_start == max(covariances)]
    matrix = latest.pivot(
        index="factor_a", columns="factor_b", values="covariance"
    ).loc[FACTORS]
    np.testing.assert_allclose(
        matrix[FACTORS], covariances[max(covariances)], atol=1e-14
    )


def compute_benchmark_errors(rows):
    """Yield held-out squared errors of ridge regressions refitted yearly on all prior years.

    The features are the current month's other scores and all of the previous month's scores.
    """
    pivot = partial(rows.pivot, index=STOCK_MONTH_KEY, columns="characteristic")
    scores = pivot(values="score")
    roles = pivot(values="role")
    current = scores.where(roles == "known", 0.0)
    stocks = current.index.get_level_values(0)
    months = to_month_ordinals(current.index.get_level_values(1))
    lagged = current.set_axis([stocks, months + 1]).reindex(
        [stocks, months], fill_value=0.0
    )
    for name in CHARACTERISTIC_NAMES:
        x = np.hstack([current.drop(columns=name), lagged])
        y = scores[name].to_numpy()
        for year in np.unique(months // 12):
            train = (months // 12 < year) & (roles[name] == "known")
            test = (months // 12 == year) & (roles[name] == "held_out")
            coefs = np.linalg.solve(
                x[train].T @ x[train] + np.eye(29), x[train].T @ y[train]
            )
            yield from (x[test] @ coefs - y[test]) ** 2


def test_imputation_beats_benchmark_on_held_out_scores(market):
    rows = market.run(queries.complete_characteristics).to_pandas()
    scores = rows.pivot(index=STOCK_MONTH_KEY, columns="characteristic", values="score")
    pd.testing.assert_frame_equal(
        scores, get_expected_rank_scores(market), check_like=True
    )

    month = to_month_ordinals(rows.month_start) % 12 + 1
    characteristic_no = rows.characteristic.map(CHARACTERISTIC_NAMES.index) + 1
    holdout_key = rows.stock_id + month + characteristic_no
    expected_roles = np.select(
        [rows.score.isna(), holdout_key % 10 == 0], ["missing", "held_out"], "known"
    )
    assert (rows.role == expected_roles).all() and rows.filled_score.between(
        -0.5, 0.5
    ).all()
    mse = ((rows.filled_score - rows.score) ** 2).groupby(rows.role).mean()
    assert mse["known"] == 0 and mse["held_out"] < np.mean(
        list(compute_benchmark_errors(rows))
    )


def test_imputation_does_not_leak_future_or_held_out_scores(spark):
    rng = np.random.default_rng(0)
    stock_months = [
        (stock, date(2020, month, 1)) for stock in range(30) for month in range(1, 7)
    ]
    keys = pd.DataFrame(stock_months, columns=STOCK_MONTH_KEY)
    values = rng.uniform(-0.5, 0.5, (len(keys), 15))
    months = np.array([day.month for day in keys.month_start])[:, None]
    holdout_mask = (keys[["stock_id"]].to_numpy() + months + np.arange(1, 16)) % 10 == 0
    results = []
    for inputs in (values, np.where(holdout_mask | (months > 4), -values, values)):
        scores_df = spark.createDataFrame(
            pa.table(keys.join(pd.DataFrame(inputs, columns=CHARACTERISTIC_NAMES)))
        )
        early_df = impute_scores(scores_df, 10).where("month_start < '2020-05-01'")
        results.append([row.filled_score for row in sorted(early_df.collect())])
    assert results[0] == pytest.approx(results[1], abs=1e-12)


def test_adjusted_p_values_match_manual_calculation():
    adjusted = adjust_p_values([0.04, 0.01, 0.5, 0.03])
    assert adjusted == pytest.approx([0.16 / 3, 0.04, 0.5, 0.16 / 3])


def test_empty_input_returns_no_risks_scores_or_signals(spark, tmp_path):
    made_up.write_tables(tmp_path, {})
    model_queries = queries.characteristic_risk_model, queries.complete_characteristics
    assert all(
        query(spark, str(tmp_path)).count() == 0
        for query in (*model_queries, accounting_signal_search)
    )
