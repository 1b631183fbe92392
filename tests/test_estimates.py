"""Tests for regressions, sketches and resampling against brute-force NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.operators.groups import SplitGroups, WholeGroups
from factorloom.operators.regression import fit_least_squares
from factorloom.operators.trimming import trim_outliers
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.quality import coverage
from factorloom.quality import queries as quality
from factorloom.research import queries as research
from factorloom.sources.schemas import DAILY_TRADES
from factorloom.sources.scratch import create_local_dataframe
from tests.compare import assert_same_records, assert_same_rows, extract_years

FACTORS = ["mkt", "smb", "vmg"]


def fit_ols_by_group(df, keys, target, features, min_rows):
    """Yield (key, rows, coefficients, RSS, design matrix) for each full-rank group with at least `min_rows` rows."""
    for key, group in df.dropna(subset=[target, *features]).groupby(keys):
        design = np.column_stack([np.ones(len(group)), group[features]])
        if len(group) >= min_rows and np.linalg.matrix_rank(design) == design.shape[1]:
            coefs = np.linalg.lstsq(design, group[target])[0]
            rss = ((group[target] - design @ coefs) ** 2).sum()
            yield key, group, coefs, rss, design


def test_cross_section_regressions(market):
    join_keys = ["stock_id", "month_start"]
    features = ["size", "ep", "bm", "reversal"]
    scores_df = market.frame("standardized_characteristics")
    df = scores_df.pivot(
        index=join_keys, columns="characteristic", values="z_score"
    ).reset_index()
    df = df.merge(market.frame("month_end_panel")[[*join_keys, "next_ret"]])
    expected = [
        (
            *month,
            len(group),
            *coefs,
            1 - rss / (len(group) * group.next_ret.var(ddof=0)),
        )
        for month, group, coefs, rss, _ in fit_ols_by_group(
            df, ["month_start"], "next_ret", features, 6
        )
    ]
    assert_same_records(market.run(research.cross_section_regressions), expected)


def test_long_short_alphas(market):
    daily_factors_df = market.frame("three_factor_returns")
    gross_returns_by_month = (1 + daily_factors_df[FACTORS]).groupby(
        pd.PeriodIndex(daily_factors_df.trade_date, freq="M")
    )
    spreads_df = market.frame("long_short_spreads").query("weighting == 'size'")
    realized_spreads_df = spreads_df.set_index(
        pd.PeriodIndex(spreads_df.month_start, freq="M") + 1
    )
    df = realized_spreads_df.join(gross_returns_by_month.prod(min_count=1) - 1)
    expected = []
    for key, group, coefs, rss, design in fit_ols_by_group(
        df, ["characteristic"], "spread", FACTORS, 6
    ):
        std_err = np.sqrt(
            rss / (len(group) - 4) * np.linalg.inv(design.T @ design)[0, 0]
        )
        expected.append((*key, len(group), coefs[0], coefs[0] / std_err, *coefs[1:]))
    assert_same_records(market.run(research.long_short_alphas), expected)


def test_stock_factor_loadings(market):
    df = market.frame("stock_day_means").merge(market.frame("three_factor_returns"))
    df["year"] = extract_years(df.trade_date)
    expected = []
    for key, group, coefs, rss, _ in fit_ols_by_group(
        df, ["stock_id", "year"], "ret", FACTORS, 120
    ):
        estimates = np.append(coefs, np.sqrt(rss / (len(group) - 4)))
        expected.append(
            (*key, len(group), *np.where(np.abs(estimates) < 1e-8, 0, estimates))
        )
    assert_same_records(market.run(research.stock_factor_loadings), expected)


def test_least_squares_skips_rank_deficient_groups(spark):
    rows = [("collinear", x, 0.1 * x + 3, x * x) for x in range(9)]
    rows += [("constant", x, 0.7, x * x) for x in range(9)]
    rows += [("too few", x, x * x, x) for x in range(2)]
    rows += [("flat target", x, x * x, 0.3) for x in range(9)] + [
        ("flat target", 1, None, 9)
    ]
    df = create_local_dataframe(spark, rows, "key string, a double, b double, y double")
    (fit,) = fit_least_squares(df, ["key"], "y", ["a", "b"]).collect()
    assert (fit.key, fit.n, fit.r_squared) == ("flat target", 9, None)
    assert fit.intercept == pytest.approx(0.3)


def compute_trimmed_stats(values):
    inliers, n_iterations = np.asarray(values), 0
    while inliers.min() < inliers.max():
        inlier_mask = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if inlier_mask.all():
            break
        inliers = inliers[inlier_mask]
        n_iterations = n_iterations + 1
    return (
        len(values),
        len(inliers),
        n_iterations,
        inliers.mean(),
        inliers.min(),
        inliers.max(),
    )


def test_iterative_outlier_trim(market):
    groups = (
        market.frame("month_end_values")
        .groupby(["month_start", "characteristic"])
        .raw_value
    )
    expected = [(*key, *compute_trimmed_stats(values)) for key, values in groups]
    assert_same_records(market.run(research.iterative_outlier_trim), expected)


@pytest.mark.parametrize(
    "groups, tail_rows", [(WholeGroups(), 15), (SplitGroups(), 60)]
)
def test_trimming_continues_when_outliers_exceed_tail_rows(spark, groups, tail_rows):
    rng = np.random.default_rng(3)
    samples = {
        "heavy": rng.standard_cauchy(600),
        "tied": [0.1] * 300 + [9.0] * 20,
        "one": [1.0],
    }
    rows = [
        (key, i, value)
        for key, values in samples.items()
        for i, value in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "key string, id int, value double")
    result = trim_outliers(df, groups, ["key"], "value", "id", tail_rows=tail_rows)
    assert_same_records(
        result.toArrow(),
        [(key, *compute_trimmed_stats(v)) for key, v in samples.items()],
    )


def test_bootstrap_intervals_approximate_reference_with_more_resamples(market):
    result = market.run(research.bootstrap_spread_intervals)
    assert_same_rows(market.run(research.bootstrap_spread_intervals), result)
    spreads_df = market.frame("long_short_spreads").query("weighting == 'size'")
    spreads_by_characteristic = {
        name: s
        for name, s in spreads_df.groupby("characteristic").spread
        if len(s) >= 12
    }
    assert sorted(result["characteristic"].to_pylist()) == sorted(
        spreads_by_characteristic
    )
    for row in result.to_pylist():
        spreads = spreads_by_characteristic[row["characteristic"]]
        bootstrap_means = (
            np.random.default_rng(4)
            .choice(spreads, (50_000, len(spreads)))
            .mean(axis=1)
        )
        assert row["n_months"] == len(spreads)
        assert row["mean_spread"] == pytest.approx(spreads.mean())
        expected_interval = pytest.approx(
            np.quantile(bootstrap_means, [0.025, 0.975]), abs=0.15 * spreads.sem()
        )
        assert [row["ci_low"], row["ci_high"]] == expected_interval


def test_approx_breakpoints_are_within_rank_error_bound(market):
    panel = market.flow().panel.toArrow().to_pandas()
    long_df = panel.melt("year", CHARACTERISTICS, var_name="characteristic")
    groups = dict(
        list(
            long_df[np.isfinite(long_df.value)]
            .groupby(["year", "characteristic"])
            .value
        )
    )
    result = market.run(quality.approx_characteristic_breakpoints).to_pylist()
    assert len(result) == len(groups)
    for row in result:
        sorted_values = np.sort(groups[row["year"], row["characteristic"]])
        assert row["n_values"] == (n := len(sorted_values))
        for name, p in coverage.BREAKPOINTS.items():
            rank_bounds = np.clip(
                [np.floor((p - 0.001) * n), np.ceil((p + 0.001) * n + 1)], 1, n
            )
            low, high = sorted_values[rank_bounds.astype(int) - 1]
            assert low <= row[name] <= high


def test_trade_coverage_is_within_five_percent(market):
    trades_df = market.frame("named_trades")
    month = trades_df.trade_date.astype(str).str[:7]
    labelled_df = pd.concat(
        [trades_df.assign(span=span) for span in (month, month.str[:4], "all")]
    )
    trades_by_span = dict(list(labelled_df.groupby("span")))
    result = market.run(quality.approx_trade_coverage).to_pylist()
    assert len(result) == len(trades_by_span)
    for row in result:
        span_df = trades_by_span[row["span"]]
        exact_counts = span_df.stock_id.nunique(), len(
            span_df.drop_duplicates(["stock_id", "trade_date"])
        )
        assert row["n_rows"] == len(span_df)
        assert (row["est_stocks"], row["est_stock_days"]) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_trade_coverage_ignores_duplicates_and_row_order(vendor):
    trades_df = vendor.data[DAILY_TRADES]
    exploded_df = trades_df.withColumn(
        "stock_id", F.explode(F.array("stock_id", -F.col("stock_id")))
    )
    results = [
        coverage.estimate_trade_coverage(df).drop("n_rows").toArrow()
        for df in (exploded_df, exploded_df.unionByName(exploded_df).repartition(7))
    ]
    assert_same_rows(*results)
