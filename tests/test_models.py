"""Test the fitted models against brute-force references, optimality conditions and held-out data."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from factorloom.models import forecasts, queries
from factorloom.models.fixed_effects import fit_two_way_fixed_effects
from factorloom.models.latent_factors import fit_latent_factors
from factorloom.models.robust_beta import fit_huber_betas
from factorloom.models.styles import STYLE_FEATURES, principal_components
from factorloom.operators.clustering import k_means
from factorloom.operators.neighbours import SearchParams, nearest_neighbours
from factorloom.operators.regression import fit_logistic_regression
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.sources.scratch import create_local_dataframe, materialize
from tests import made_up
from tests.compare import assert_same_records, assert_same_rows, extract_years

STOCK_MONTH_KEY = ["stock_id", "month_start"]
FEATURE_SCHEMA = "stock_id bigint, month_start date, next_ret double, " + ", ".join(
    f"{name} double" for name in CHARACTERISTICS
)


def get_expected_features(market):
    scores = market.frame("standardized_characteristics")
    wide = scores.pivot(
        index=STOCK_MONTH_KEY, columns="characteristic", values="rank_score"
    )
    rows = market.frame("month_end_panel")[[*STOCK_MONTH_KEY, "next_ret"]].join(
        wide, on=STOCK_MONTH_KEY
    )
    return rows.fillna(dict.fromkeys(CHARACTERISTICS, 0)).assign(
        year=extract_years(rows.month_start)
    )


def with_intercept(values):
    return np.column_stack([np.ones(len(values)), values])


def build_yearly_return_matrices(market):
    """Yield each year with its stock-by-date return matrix, keeping stocks with at least 120 returns."""
    returns = market.frame("stock_day_means").dropna(subset="ret")
    for year, rows in returns.groupby(extract_years(returns.trade_date)):
        matrix = rows.pivot(index="stock_id", columns="trade_date", values="ret")
        yield year, matrix[matrix.count(axis=1) >= 120].dropna(axis=1, how="all")


def test_fixed_effects_match_dummy_variable_regression(market):
    labelled = market.frame("month_end_panel")[[*STOCK_MONTH_KEY, "next_ret"]].dropna()
    rows = market.frame("standardized_characteristics").merge(labelled)
    expected = []
    for name, group in rows.groupby("characteristic"):
        stock_dummies = pd.get_dummies(group.stock_id)
        month_dummies = pd.get_dummies(group.month_start)
        design = np.column_stack(
            [group.rank_score, stock_dummies, month_dummies]
        ).astype(float)
        slope = np.linalg.lstsq(design, group.next_ret, rcond=1e-10)[0][0]
        expected.append(
            (name, len(group), stock_dummies.shape[1], month_dummies.shape[1], slope)
        )
    assert_same_records(market.run(queries.fixed_effects_slopes), expected)


def test_slope_is_null_when_score_is_collinear_with_fixed_effects(spark):
    stock_months = [
        (stock, month) for stock in (1, 2, 3) for month in (1, 2, stock + 2)
    ]
    rows = [(s, date(2020, m, 1), s / 7 + m / 3, s * m) for s, m in stock_months]
    schema = "stock_id int, month_start date, rank_score double, next_ret double"
    scores = create_local_dataframe(spark, rows, schema).withColumn(
        "characteristic", F.lit("x")
    )
    (row,) = fit_two_way_fixed_effects(scores, range(2020, 2021)).collect()
    assert tuple(row) == ("x", 9, 3, 5, None)


def test_principal_components_match_eigendecomposition(market):
    eigenvalues, eigenvectors = np.linalg.eigh(
        get_expected_features(market)[CHARACTERISTICS].cov()
    )
    expected = []
    for component in (1, 2, 3):
        vector, variance_ratio = (
            eigenvectors[:, -component],
            eigenvalues[-component] / eigenvalues.sum(),
        )
        loadings = vector if vector.max() > -vector.min() else -vector
        expected += [
            (component, *entry, variance_ratio)
            for entry in zip(CHARACTERISTICS, loadings)
        ]
    assert_same_records(market.run(queries.characteristic_components), expected)


def test_models_handle_insufficient_training_data(spark):
    single_row_df = create_local_dataframe(
        spark, [(1, date(2024, 1, 1), 0.1, *[0] * 15)], FEATURE_SCHEMA
    )
    assert principal_components(single_row_df).isEmpty()
    assert forecasts.walk_forward_forecast(single_row_df).isEmpty()
    assert forecasts.quadratic_forecast(single_row_df).first().forecast is None
    assert (
        fit_logistic_regression(
            single_row_df.withColumn("y", F.lit(True)), "y", ["size"], 0.1
        )
        is None
    )


def test_walk_forward_matches_ridge_fit_on_prior_years(market):
    rows, expected = get_expected_features(market), []
    for year, held_out in rows.groupby("year"):
        train = rows[rows.year < year].dropna()
        if len(train) >= 24:
            ridge_penalty = np.sqrt(0.01 * len(train)) * np.eye(16)[1:]
            design = np.vstack([with_intercept(train[CHARACTERISTICS]), ridge_penalty])
            coefficients = np.linalg.lstsq(
                design, np.append(train.next_ret, np.zeros(15))
            )[0]
            forecast = with_intercept(held_out[CHARACTERISTICS]) @ coefficients
            for row, value in zip(held_out.itertuples(), forecast):
                label = None if np.isnan(row.next_ret) else row.next_ret
                expected.append(
                    (row.stock_id, row.month_start, len(train), value, label)
                )
    assert_same_records(market.run(queries.walk_forward_return_forecast), expected)


def test_nonlinear_forecast_covers_all_rows_and_beats_mean_baseline(market):
    result = market.run(queries.nonlinear_return_forecast).to_pandas()
    rows = get_expected_features(market).merge(
        result.drop(columns="next_ret"), validate="1:1"
    )
    assert len(rows) == len(result) == len(get_expected_features(market))
    folds = np.select(
        [rows.next_ret.isna(), rows.year < 2023], ["unlabeled", "train"], "test"
    )
    assert (rows.fold == folds).all() and np.isfinite(rows.forecast).all()
    train = rows[rows.fold == "train"]
    assert ((train.forecast - train.next_ret) ** 2).mean() < train.next_ret.var(ddof=0)


def test_nonlinear_forecast_learns_interaction_without_label_leakage(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-0.5, 0.5, (4_000, 15))
    x[-1] = x[0]
    y = x[:, 0] * x[:, 1] + x[:, 2] ** 2 + rng.normal(0, 0.02, len(x))
    rows = [(i, date(2019 + i % 5, 1, 1), y[i], *x[i]) for i in range(len(x))]
    features = create_local_dataframe(spark, rows, FEATURE_SCHEMA)
    result = forecasts.quadratic_forecast(features).toArrow().sort_by("stock_id")
    held_out = result.to_pandas().query("fold == 'test'")
    assert held_out.forecast.corr(held_out.next_ret) > 0.95
    assert result["forecast"][0] == result["forecast"][-1]

    relabelled = features.withColumn(
        "next_ret", F.expr("if(month_start < '2023', next_ret, 9)")
    )
    relabelled_result = forecasts.quadratic_forecast(relabelled).toArrow()
    assert_same_rows(
        relabelled_result.drop_columns("next_ret"), result.drop_columns("next_ret")
    )


def test_loss_probabilities_minimize_penalized_log_loss(market):
    reports = market.frame("quarterly_factors")
    rows = reports.merge(
        market.run(queries.loss_probability).to_pandas(), validate="1:1"
    )
    assert len(rows) == len(reports)
    loss_flags = {
        (r.stock_id, r.period_end): r.recurring_profit < 0 for r in reports.itertuples()
    }
    next_year_keys = [
        (r.stock_id, r.period_end.replace(year=r.year + 1)) for r in rows.itertuples()
    ]
    assert rows.next_loss.tolist() == [loss_flags.get(key) for key in next_year_keys]
    assert (rows.in_training == (rows.next_loss.notna() & (rows.year < 2023))).all()

    design = with_intercept(rows[forecasts.LOSS_FEATURES].clip(-1, 1).fillna(0))
    logits = np.log(rows.probability / (1 - rows.probability))
    coefficients = np.linalg.lstsq(design, logits)[0]
    np.testing.assert_allclose(design @ coefficients, logits, atol=1e-9)
    train_mask = rows.in_training.to_numpy()
    errors = rows.probability[train_mask] - rows.next_loss[train_mask].astype(float)
    gradient = design[train_mask].T @ errors / train_mask.sum() + 2e-4 * np.append(
        0, coefficients[1:]
    )
    assert np.abs(gradient).max() < 1e-10


def assert_good_clusters(points, cluster_no, squared_distance, k):
    sizes = cluster_no.value_counts().sort_index()
    assert sizes.index.tolist() == list(
        range(1, min(k, len(points.drop_duplicates())) + 1)
    )
    assert sizes.is_monotonic_decreasing
    centroids = points.groupby(cluster_no).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_no - 1]
    np.testing.assert_allclose(squared_distance, assigned_distances, atol=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    baseline_bins = np.floor((points.iloc[:, 0] + 0.5) * k)
    baseline_inertia = (
        ((points - points.groupby(baseline_bins).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert assigned_distances.sum() <= baseline_inertia + 1e-12


def test_style_clusters(market):
    result = market.run(queries.style_clusters).to_pandas()
    rows = get_expected_features(market).merge(result, validate="1:1")
    assert len(rows) == len(result) == len(get_expected_features(market))
    assert_good_clusters(
        rows[STYLE_FEATURES], rows.cluster_no, rows.squared_distance, 6
    )


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_k_means_handles_few_distinct_points_in_one_grid_cell(spark, distinct):
    rows = [(i, 0.1 + i % distinct / 1000, 0.3) for i in range(40)]
    points = create_local_dataframe(spark, rows, "id int, a double, b double")
    result = k_means(points, ["a", "b"], 4, -0.5, 0.5).toArrow().to_pandas()
    assert_good_clusters(
        result[["a", "b"]], result.cluster_no, result.squared_distance, 4
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    rows = [
        (i, *xy)
        for i, xy in enumerate(np.random.default_rng(6).uniform(-0.5, 0.5, (300, 2)))
    ]
    points = create_local_dataframe(spark, rows, "id int, a double, b double")
    partitioned_dfs = points.coalesce(1), materialize(points.repartition(7))
    assert_same_rows(
        *(k_means(df, ["a", "b"], 6, -0.5, 0.5).toArrow() for df in partitioned_dfs)
    )


def assert_huber_minimum(x, y, alpha, beta):
    clipped_residuals = np.clip(y - alpha - beta * x, -0.02, 0.02)
    assert (
        abs(clipped_residuals.mean()) < 1e-12
        and abs((clipped_residuals * x).mean()) < 1e-12 * x.std()
    )


def test_robust_betas_minimize_huber_loss(market):
    rows = market.frame("stock_day_means").merge(market.frame("market_returns"))
    pairs = rows.dropna(subset=["ret", "weighted_ret"])
    groups = pairs.groupby(["stock_id", extract_years(pairs.trade_date)])
    expected = {key: returns for key, returns in groups if len(returns) >= 120}
    result = market.run(queries.robust_market_beta).to_pylist()
    assert len(result) == len(expected)
    for row in result:
        returns = expected[row["stock_id"], row["year"]]
        assert row["n_days"] == len(returns)
        assert_huber_minimum(
            returns.weighted_ret, returns.ret, row["alpha"], row["beta"]
        )


def test_robust_betas_converge_when_nearly_every_day_is_an_outlier(spark):
    rng = np.random.default_rng(7)
    days = made_up.weekdays("2020-01-01", "2021-12-31")
    x = np.where(
        [day.year == 2020 for day in days], rng.normal(0, 0.01, len(days)), 0.003
    )
    ys = [scale * rng.standard_cauchy(len(days)) for scale in (0, 0.01, 1, 100) * 5]
    rows = [
        (stock, *observation)
        for stock, y in enumerate(ys)
        for observation in zip(days, y)
    ]
    returns = create_local_dataframe(
        spark, rows, "stock_id int, trade_date date, ret double"
    )
    market = create_local_dataframe(
        spark, zip(days, x), "trade_date date, weighted_ret double"
    )
    result = fit_huber_betas(returns, market).collect()
    assert len(result) == len(ys), "a year in which the market never moves has no beta"
    for row in result:
        assert_huber_minimum(
            x[: row.n_days], ys[row.stock_id][: row.n_days], row.alpha, row.beta
        )


def test_latent_factors_fit_at_least_as_well_as_zero_filled_svd(market, tmp_path):
    result = market.run(
        partial(queries.latent_return_factors, output=str(tmp_path))
    ).to_pandas()
    stored_factors = pd.read_parquet(tmp_path / "factors").set_index("trade_date")
    matrices_by_year = {
        year: matrix
        for year, matrix in build_yearly_return_matrices(market)
        if len(matrix) >= 5
    }
    assert set(result.year) == set(matrices_by_year)
    for year, matrix in matrices_by_year.items():
        stocks = result[result.year == year].set_index("stock_id").sort_index()
        pd.testing.assert_series_equal(
            stocks.n_days, matrix.count(axis=1), check_names=False, check_dtype=False
        )
        loadings = stocks.filter(like="loading")
        factors = [
            np.linalg.lstsq(loadings[r.notna()], r.dropna())[0]
            for _, r in matrix.items()
        ]
        for values in (
            np.array(factors),
            stored_factors.loc[matrix.columns].to_numpy(),
        ):
            residual_ss = ((matrix - loadings.to_numpy() @ values.T) ** 2).sum(axis=1)
            np.testing.assert_allclose(
                stocks.residual_ss, residual_ss, rtol=1e-7, atol=1e-12
            )
        np.testing.assert_allclose(stocks.total_ss, (matrix**2).sum(axis=1))
        u, s, vt = np.linalg.svd(matrix.fillna(0), full_matrices=False)
        assert stocks.residual_ss.sum() <= np.nansum(
            (matrix - u[:, :3] * s[:3] @ vt[:3]) ** 2
        )


def test_fits_raise_on_non_convergence(odd):
    flow = odd.flow()
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_latent_factors(flow.returns, max_sweeps=1)
    with pytest.raises(PythonException, match="did not converge"):
        fit_huber_betas(flow.returns, flow.market, max_steps=1).collect()


def find_exact_neighbours(vectors):
    normalized = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    similarities = (normalized @ normalized.T).round(13)
    for stock, row in similarities.iterrows():
        top_k = row.drop(stock).sort_values(ascending=False, kind="stable").head(5)
        yield from (
            (stock, rank, *peer) for rank, peer in enumerate(top_k.items(), start=1)
        )


def test_peer_search_is_exact_for_small_market(market):
    equal_ret = market.frame("market_returns").set_index("trade_date").equal_ret
    expected = []
    for year, matrix in build_yearly_return_matrices(market):
        excess = (matrix - equal_ret[matrix.columns]).fillna(0)
        nonzero_excess = excess[np.linalg.norm(excess, axis=1) >= 1e-9]
        expected += [(year, *peer) for peer in find_exact_neighbours(nonzero_excess)]
    assert_same_records(market.run(queries.approx_return_peers), expected)


def run_neighbour_search(spark, values, params, per_year=1_000_000):
    df = spark.createDataFrame(
        pa.table({"id": range(len(values)), "days": list(values)})
    )
    cells = F.transform("days", lambda value, day: F.struct(day, value)).alias("cells")
    vectors = df.select(
        (2020 + F.floor(F.col("id") / per_year)).alias("year"), "id", cells
    )
    return nearest_neighbours(vectors, "year", "id", params)


@pytest.mark.parametrize("structure", ["sectors", "none", "one third are copies"])
def test_peer_search_has_high_recall_for_large_market(spark, structure):
    rng = np.random.default_rng(8)
    n = 1_200
    n_dims = 60
    values = rng.normal(size=(n, n_dims))
    if structure != "none":
        values += rng.normal(size=(30, n_dims))[rng.integers(30, size=n)]
    if structure == "one third are copies":
        values[::3] = values[0]
    params = SearchParams(n_dims, audited=200, bucket_rows=32)
    result = run_neighbour_search(spark, values, params).peers.toArrow().to_pandas()

    assert len(result) == 5 * n == len(result.drop_duplicates(["id", "peer_id"]))
    assert (result.id != result.peer_id).all()
    normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
    np.testing.assert_allclose(
        result.similarity,
        (normalized[result.id] * normalized[result.peer_id]).sum(axis=1),
    )
    expected_pairs = {
        (a, b)
        for a, _, b, cosine in find_exact_neighbours(pd.DataFrame(values))
        if cosine >= 0.3
    }
    assert len(expected_pairs & set(zip(result.id, result.peer_id))) >= 0.93 * len(
        expected_pairs
    )


@pytest.mark.parametrize("cosine", [0.0, 0.4], ids=["noise", "groups of 20"])
def test_peer_search_comparisons_grow_subquadratically(spark, cosine):
    rng = np.random.default_rng(9)
    n_dims = 244
    comparison_ratios = []
    for n in (3_000, 9_000):
        group_signal = rng.normal(size=(n // 20, n_dims)).repeat(20, axis=0)
        values = np.sqrt(cosine) * group_signal + np.sqrt(1 - cosine) * rng.normal(
            size=(n, n_dims)
        )
        peers, comparisons = run_neighbour_search(spark, values, SearchParams(n_dims))
        result = peers.toArrow().to_pandas()
        assert len(result) == 5 * n
        comparison_ratios.append(comparisons / n**2)

        normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
        scores = normalized[:500] @ normalized.T
        top_k = np.argsort(-scores)[:, 1:6]
        expected_pairs = {
            (a, b) for a, row in enumerate(top_k) for b in row if scores[a, b] >= 0.3
        }
        assert len(expected_pairs & set(zip(result.id, result.peer_id))) >= 0.9 * len(
            expected_pairs
        )
    is_subquadratic = (
        comparison_ratios[1] < 0.6 * comparison_ratios[0] and comparison_ratios[1] < 0.3
    )
    if cosine == 0 and not is_subquadratic:
        pytest.xfail(
            "the few close pairs in pure noise are found only by an exact search"
        )
    assert is_subquadratic


def test_noise_year_skips_exact_search_when_another_year_has_peers(spark):
    rng = np.random.default_rng(10)
    n = 5_000
    n_dims = 244
    values = rng.normal(size=(2 * n, n_dims))
    values[:n] += 1.5 * rng.normal(size=(n // 20, n_dims)).repeat(20, axis=0)
    peers, comparisons = run_neighbour_search(
        spark, values, SearchParams(n_dims, audited=300), per_year=n
    )
    result = peers.toArrow().to_pandas()
    assert len(result) == 10 * n and comparisons < 0.5 * n**2

    normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
    expected_pairs = set()
    for offset in (0, n):
        scores = normalized[offset : offset + 500] @ normalized[offset : offset + n].T
        top_k = enumerate(np.argsort(-scores)[:, 1:6])
        expected_pairs |= {
            (offset + a, offset + b)
            for a, row in top_k
            for b in row
            if scores[a, b] >= 0.3
        }
    assert len(expected_pairs & set(zip(result.id, result.peer_id))) >= 0.9 * len(
        expected_pairs
    )


def test_peer_search_over_few_tiles_is_exact_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(11)
    n = 2_600
    n_dims = 16
    values = rng.choice([-1.0, 1.0], size=(n, n_dims))
    peers, comparisons = run_neighbour_search(
        spark, values, SearchParams(n_dims, tile_rows=1_300, exact_tiles=2)
    )
    result = peers.toArrow().to_pandas().sort_values(["id", "peer_rank"])

    scores = values @ values.T / n_dims
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, kind="stable")[:, :5]
    assert (
        result.peer_id.tolist() == top_k.ravel().tolist() and comparisons < 0.8 * n**2
    )
    assert (
        result.similarity.tolist()
        == np.take_along_axis(scores, top_k, 1).ravel().tolist()
    )
