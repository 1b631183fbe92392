"""Estimate statistical risk factors from returns with missing values.

Each year is initialized with the principal components of its zero-filled returns. Alternating least
squares (ALS) then fits only the observed returns, and no half-step can increase the error.
Per-stock loadings stay on the executors; only daily sums are collected to the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom.models.stock_years import build_yearly_vectors
from factorloom.operators.vectors import (
    DAYS_IN_YEAR,
    map_vectors,
    register_pickle_by_value,
    sum_vectors,
)
from factorloom.sources.scratch import create_local_dataframe, materialize

register_pickle_by_value(__name__)

N_FACTORS = 3
MIN_STOCKS_PER_YEAR = 5

# A year has converged once an iteration reduces its squared error by less than this fraction,
_MIN_IMPROVEMENT = 2e-3
# or once that error falls below this fraction of its sum of squared returns.
_EXACT_FIT_TOLERANCE = 1e-9

YearlyFactors = dict[int, np.ndarray]


def fit_latent_factors(
    returns: DataFrame, max_sweeps: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Return the loadings and fit statistics per stock-year, and the factor values per date.

    Each year is iterated to convergence independently. Raises ``RuntimeError`` if any year needs
    more than ``max_sweeps`` ALS iterations.
    """
    vectors = materialize(build_yearly_vectors(returns, ["ret"]))
    stock_counts = vectors.groupBy("year").count().collect()
    vectors = vectors.filter(
        vectors.year.isin([y for y, n in stock_counts if n >= MIN_STOCKS_PER_YEAR])
    )

    factors = _principal_components(vectors)
    basis, unconverged = {}, dict.fromkeys(factors, np.inf)
    for _ in range(max_sweeps):
        if not unconverged:
            break
        basis |= {year: factors[year] for year in unconverged}
        updated_factors, errors = _run_als_iteration(
            vectors.filter(vectors.year.isin(*unconverged)), basis
        )
        factors |= updated_factors
        unconverged = {
            year: error
            for year, error in errors.items()
            if _EXACT_FIT_TOLERANCE < error < (1 - _MIN_IMPROVEMENT) * unconverged[year]
        }
    if unconverged:
        raise RuntimeError(
            f"the latent factors of {sorted(unconverged)} did not converge"
        )

    def summarize_fit(year: int, returns: np.ndarray) -> np.ndarray:
        loadings = _fit_loadings(returns, basis[year])
        residuals = returns - loadings @ factors[year].T
        sums_of_squares = [
            np.nansum(values**2, axis=1) for values in (returns, residuals)
        ]
        return np.column_stack([*sums_of_squares, loadings])

    output_cols = [
        "total_ss",
        "residual_ss",
        *(f"loading_{i + 1}" for i in range(N_FACTORS)),
    ]
    stock_loadings = map_vectors(
        vectors, "year", DAYS_IN_YEAR, summarize_fit, output_cols
    )
    return stock_loadings, _factors_to_df(returns.sparkSession, factors)


def _principal_components(vectors: DataFrame) -> YearlyFactors:
    def compute_gram_matrix(_: int, returns: np.ndarray) -> np.ndarray:
        filled = np.nan_to_num(returns)
        return filled.T @ filled

    components = {}
    for year, flat_gram in sum_vectors(
        vectors, "year", DAYS_IN_YEAR, compute_gram_matrix
    ).items():
        _, eigenvectors = np.linalg.eigh(flat_gram.reshape(DAYS_IN_YEAR, DAYS_IN_YEAR))
        components[year] = eigenvectors[:, : -N_FACTORS - 1 : -1]
    return components


def _run_als_iteration(
    vectors: DataFrame, basis: YearlyFactors
) -> tuple[YearlyFactors, dict[int, float]]:
    """Fit loadings to ``basis``, then refit the factors to them; days without returns get NaN.

    Also returns the unexplained fraction of each year's sum of squared returns.
    """

    def compute_daily_sums(year: int, returns: np.ndarray) -> np.ndarray:
        gram, moment = _normal_equations(returns.T, _fit_loadings(returns, basis[year]))
        n_obs = (~np.isnan(returns)).sum(axis=0)
        total_ss = np.nansum(returns**2, axis=0)
        return np.column_stack(
            [n_obs, total_ss, moment, gram.reshape(DAYS_IN_YEAR, -1)]
        )

    factors, errors = {}, {}
    for year, flat_sums in sum_vectors(
        vectors, "year", DAYS_IN_YEAR, compute_daily_sums
    ).items():
        daily_sums = flat_sums.reshape(DAYS_IN_YEAR, -1)
        n_obs, total_ss, moment, gram = np.hsplit(daily_sums, [1, 2, 2 + N_FACTORS])
        fitted = _solve_normal_equations(gram.reshape(-1, N_FACTORS, N_FACTORS), moment)
        factors[year] = np.where(n_obs > 0, fitted, np.nan)
        errors[year] = (
            1 - np.vdot(fitted, moment) / total_ss.sum() if total_ss.any() else 0.0
        )
    return factors, errors


def _fit_loadings(returns: np.ndarray, factors: np.ndarray) -> np.ndarray:
    # Orthonormalizing the factors gives the same fit and keeps the loadings well scaled.
    basis, _ = np.linalg.qr(np.nan_to_num(factors))
    return _solve_normal_equations(*_normal_equations(returns, basis))


def _normal_equations(
    targets: np.ndarray, design: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the normal equations to regress each row of ``targets`` on ``design``, skipping NaNs."""
    outer = np.einsum("di,dj->dij", design, design).reshape(len(design), -1)
    gram = (~np.isnan(targets)).astype(float) @ outer
    return gram.reshape(-1, N_FACTORS, N_FACTORS), np.nan_to_num(targets) @ design


def _solve_normal_equations(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    return np.einsum(
        "rij,rj->ri", np.linalg.pinv(gram, rcond=1e-13, hermitian=True), moment
    )


def _factors_to_df(spark: SparkSession, factors: YearlyFactors) -> DataFrame:
    rows = [
        (date(year, 1, 1) + timedelta(days=day_offset), *values)
        for year, daily_factors in sorted(factors.items())
        for day_offset, values in enumerate(daily_factors)
        if not np.isnan(values[0])
    ]
    columns = ["trade_date date", *(f"factor_{i + 1} double" for i in range(N_FACTORS))]
    return create_local_dataframe(spark, rows, ", ".join(columns))
