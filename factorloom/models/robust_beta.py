"""Yearly market betas from Huber regression, which downweights bad ticks and limit moves."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.models.stock_years import build_yearly_vectors
from factorloom.operators.vectors import (
    DAYS_IN_YEAR,
    map_vectors,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Residuals beyond this threshold are penalized linearly instead of quadratically.
HUBER_DELTA = 0.02

_GRADIENT_TOLERANCE = 1e-13
_MIN_DAMPING = 1e-9


def fit_huber_betas(
    returns: DataFrame,
    market: DataFrame,
    delta: float = HUBER_DELTA,
    max_steps: int = 1_000,
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` against the value-weighted market for each stock and year.

    The job fails if any fit has not converged after ``max_steps`` iterations.
    """
    returns_with_market = returns.join(F.broadcast(market), "trade_date")
    has_market_variance = F.array_min("cells.weighted_ret") < F.array_max(
        "cells.weighted_ret"
    )
    vectors = build_yearly_vectors(returns_with_market, ["weighted_ret", "ret"]).filter(
        has_market_variance
    )
    return map_vectors(
        vectors,
        "year",
        DAYS_IN_YEAR,
        lambda _, x, y: _fit_huber(x, y, delta, max_steps),
        ["alpha", "beta"],
    )


def _fit_huber(
    x: np.ndarray, y: np.ndarray, delta: float, max_steps: int
) -> np.ndarray:
    """Minimize each row's Huber loss with vectorized damped Newton steps, starting from OLS.

    Outliers contribute no curvature, so the Hessian uses their iteratively reweighted least squares
    (IRLS) weights times a damping factor. A factor of 1 is stable but slow; 0 gives the exact
    minimum once the outliers are known. Each row's damping decreases after an accepted step and
    increases after a rejected one.
    """
    observed = ~np.isnan(x)
    x_mean = np.nanmean(x, axis=1)
    x_std = np.nanstd(x, axis=1)
    design = np.stack(
        [observed, np.nan_to_num((x - x_mean[:, None]) / x_std[:, None])], axis=1
    )
    y, n_obs = np.nan_to_num(y), observed.sum(axis=1)

    coefs = np.einsum("rkd,rd->rk", design, y) / n_obs[:, None]
    damping = np.full(len(x), 1e-3)
    active_rows = np.arange(len(x))
    for _ in range(max_steps):
        active_design = design[active_rows]
        residuals = y[active_rows] - np.einsum(
            "rk,rkd->rd", coefs[active_rows], active_design
        )
        gradient = np.einsum(
            "rkd,rd->rk", active_design, np.clip(residuals, -delta, delta)
        )
        magnitude = np.maximum(np.abs(residuals), delta)
        weights = np.where(
            magnitude > delta, damping[active_rows, None] * delta / magnitude, 1.0
        )
        hessian = (active_design * weights[:, None]) @ active_design.transpose(0, 2, 1)
        step = np.einsum(
            "rkj,rj->rk", np.linalg.pinv(hessian, hermitian=True), gradient
        )

        trial_residuals = residuals - np.einsum("rk,rkd->rd", step, active_design)
        accepted = _huber_loss(trial_residuals, delta) <= _huber_loss(
            residuals, delta
        ) * (1 + 1e-14)
        coefs[active_rows[accepted]] += step[accepted]
        damping[active_rows] = np.clip(
            damping[active_rows] * np.where(accepted, 0.1, 30.0), _MIN_DAMPING, 1.0
        )
        active_rows = active_rows[
            np.abs(gradient).max(axis=1)
            > _GRADIENT_TOLERANCE * delta * n_obs[active_rows]
        ]
        if not active_rows.size:
            break
    else:
        raise RuntimeError(
            f"{active_rows.size} robust betas did not converge in {max_steps} steps"
        )
    beta = coefs[:, 1] / x_std
    return np.column_stack([coefs[:, 0] - beta * x_mean, beta])


def _huber_loss(residuals: np.ndarray, delta: float) -> np.ndarray:
    clipped = np.clip(residuals, -delta, delta)
    return (clipped * (residuals - clipped / 2)).sum(axis=1)
