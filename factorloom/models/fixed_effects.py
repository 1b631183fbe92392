"""Return regressions with stock and month fixed effects.

Alternately demeaning by stock and month converges slowly when stock histories overlap little.
Instead, stock effects are removed exactly by demeaning each stock's row. Month effects are then
solved for directly, since there is only one per month in the sample.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import month_index
from factorloom.operators.vectors import (
    register_pickle_by_value,
    sum_vectors,
    to_vectors,
)
from factorloom.sources.scratch import create_local_dataframe

register_pickle_by_value(__name__)

# Below this residual sum of squares, the effects absorb the score and the slope is not identified.
_ABSORPTION_TOLERANCE = 1e-9


def fit_two_way_fixed_effects(standardized_df: DataFrame, years: range) -> DataFrame:
    """Regress next month's return on each characteristic's rank score in a single pass."""
    n_months = 12 * len(years)
    histories_df = to_vectors(
        standardized_df.filter(F.isnotnull("next_ret")),
        ["characteristic", "stock_id"],
        month_index("month_start") - 12 * years.start,
        ["rank_score", "next_ret"],
    )
    sums = sum_vectors(histories_df, "characteristic", n_months, _within_stock_sums)
    rows = [
        (name, *_solve_slope(flat_sums, n_months)) for name, flat_sums in sums.items()
    ]
    schema = "characteristic string, n_rows bigint, n_stocks bigint, n_months bigint, slope double"
    return create_local_dataframe(standardized_df.sparkSession, rows, schema)


def _within_stock_sums(_: str, scores: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Return counts and the cross products of stock-demeaned month dummies, scores and returns."""
    observed = (~np.isnan(scores)).astype(float)
    month_counts = observed.sum(axis=0)
    demeaned = [
        np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True))
        for m in (scores, returns)
    ]
    dummy_block = np.diag(month_counts) - observed.T @ (
        observed / observed.sum(axis=1, keepdims=True)
    )
    cross_block = np.column_stack([m.sum(axis=0) for m in demeaned])
    value_block = np.array([[np.vdot(a, b) for b in demeaned] for a in demeaned])
    gram = np.block([[dummy_block, cross_block], [cross_block.T, value_block]])
    return np.concatenate([[len(scores)], month_counts, gram.ravel()])


def _solve_slope(
    flat_sums: np.ndarray, n_months: int
) -> tuple[int, int, int, float | None]:
    """Return the row, stock and month counts, and the slope after partialling out month effects."""
    (n_stocks,), month_counts, gram = np.split(flat_sums, [1, 1 + n_months])
    gram = gram.reshape(n_months + 2, n_months + 2)
    # After scaling by monthly row counts, the eigenvalues lie between 0 and 1, with one zero per
    # connected component (a set of months that shares no stock with the rest).
    scale = 1 / np.sqrt(np.maximum(month_counts, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-2, :-2] * np.outer(scale, scale))
    is_estimable = eigenvalues > 1e-11
    projected = eigenvectors[:, is_estimable].T @ (gram[:-2, -2:] * scale[:, None])
    residual_gram = gram[-2:, -2:] - projected.T @ (
        projected / eigenvalues[is_estimable, None]
    )
    slope = (
        residual_gram[0, 1] / residual_gram[0, 0]
        if residual_gram[0, 0] >= _ABSORPTION_TOLERANCE
        else None
    )
    return int(month_counts.sum()), int(n_stocks), np.count_nonzero(month_counts), slope
