"""Yearly long-only minimum-variance portfolios under the three-factor model.

With factors whitened (uncorrelated, unit variance), let a stock have exposures ``c`` and residual
variance ``d``. Its optimal weight is proportional to ``max(1 - c.u, 0) / d``, where the 3-vector
``u`` minimizes the convex loss ``|u|^2 + sum(max(1 - c.u, 0)^2 / d)``. Newton's method solves for
``u`` from a few sums per year, so the full stock covariance matrix is never built.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.vectors import (
    columns_to_cells,
    map_vectors,
    register_pickle_by_value,
    sum_vectors,
)
from factorloom.research.factors import FACTORS
from factorloom.sources.scratch import materialize

register_pickle_by_value(__name__)

MIN_WEIGHT = 1e-9

_N_FACTORS = len(FACTORS)


@dataclass
class _LineSearchState:
    """Backtracking line search state for one year: the best ``u`` so far and the trial step."""

    best: np.ndarray = field(default_factory=lambda: np.zeros(_N_FACTORS))
    step: np.ndarray = field(default_factory=lambda: np.zeros(_N_FACTORS))
    loss: float = np.inf

    def advance(self, sums: np.ndarray) -> bool:
        """Update the state from the sums at ``best + step`` and return whether it has converged."""
        trial = self.best + self.step
        loss = trial @ trial + sums[_N_FACTORS, _N_FACTORS]
        if loss > self.loss * (1 + 1e-12):
            self.step /= 2
            return False
        self.best, self.loss = trial, loss
        self.step = np.linalg.solve(
            np.eye(_N_FACTORS) + sums[:_N_FACTORS, :_N_FACTORS],
            sums[:_N_FACTORS, _N_FACTORS] - trial,
        )
        return np.linalg.norm(self.step) <= 1e-12 * np.linalg.norm(trial)


def compute_min_variance_weights(
    loadings: DataFrame,
    universe: DataFrame,
    factor_returns: DataFrame,
    max_steps: int = 500,
) -> DataFrame:
    """Compute weights and risk metrics for the stocks that are investable in December of each year.

    ``portfolio_beta`` is 1 for a held stock and at least 1 for the others. Raises ``RuntimeError``
    if any year has not converged after ``max_steps`` iterations.
    """
    december_universe = universe.filter(
        F.col("investable") & (F.month("month_start") == 12)
    )
    candidates = december_universe.select(
        "stock_id", F.year("month_start").alias("year")
    )
    stocks = materialize(
        loadings.filter(F.col("residual_sd") > 0)
        .join(candidates, ["stock_id", "year"], "left_semi")
        .select(
            "year",
            "stock_id",
            columns_to_cells([*(f"beta_{name}" for name in FACTORS), "residual_sd"]),
        )
    )
    cov_roots = _covariance_roots(factor_returns)

    states = {year: _LineSearchState() for year in cov_roots}
    unconverged = list(states)

    def compute_newton_sums(year: int, cells: np.ndarray) -> np.ndarray:
        exposures = cells[:, :_N_FACTORS] @ cov_roots[year]
        slack = 1 - exposures @ (states[year].best + states[year].step)
        active_terms = (np.column_stack([exposures, slack]) / cells[:, _N_FACTORS:])[
            slack > 0
        ]
        return active_terms.T @ active_terms

    for _ in range(max_steps):
        if not unconverged:
            break
        sums = sum_vectors(
            stocks.filter(F.col("year").isin(unconverged)),
            "year",
            _N_FACTORS + 1,
            compute_newton_sums,
        )
        unconverged = [
            y
            for y in sums
            if not states[y].advance(sums[y].reshape(_N_FACTORS + 1, _N_FACTORS + 1))
        ]
    if unconverged:
        raise RuntimeError(f"the portfolios of {sorted(unconverged)} did not converge")

    def compute_weights_and_risks(year: int, cells: np.ndarray) -> np.ndarray:
        exposures = cells[:, :_N_FACTORS] @ cov_roots[year]
        residual_variance = cells[:, _N_FACTORS] ** 2
        # At the optimum, the loss equals both the sum of raw weights and 1 / portfolio variance.
        systematic_beta = exposures @ states[year].best
        raw_weight_sum = states[year].loss
        weight = (1 - systematic_beta) / residual_variance / raw_weight_sum
        return np.column_stack(
            [
                np.where(weight < MIN_WEIGHT, 0.0, weight),
                np.sqrt((exposures**2).sum(axis=1) + residual_variance),
                np.full(len(cells), raw_weight_sum**-0.5),
                np.maximum(systematic_beta, 1.0),
            ]
        )

    output_cols = ["weight", "stock_sd", "portfolio_sd", "portfolio_beta"]
    return map_vectors(
        stocks, "year", _N_FACTORS + 1, compute_weights_and_risks, output_cols
    )


def _covariance_roots(factor_returns: DataFrame) -> dict[int, np.ndarray]:
    """Return a matrix ``R`` per year such that ``R @ R.T`` is the daily factor covariance matrix."""
    covariances = [F.covar_samp(a, b) for a in FACTORS for b in FACTORS]
    yearly_covariances = (
        factor_returns.dropna(subset=FACTORS)
        .groupBy(F.year("trade_date"))
        .agg(*covariances)
    )
    roots = {}
    for year, *entries in yearly_covariances.dropna().collect():
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(entries, (_N_FACTORS, _N_FACTORS))
        )
        roots[year] = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
    return roots
