"""Regressions fitted from moments, which are aggregated map-side regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import is_non_constant

# A feature is collinear if the others leave less than this fraction of its mean square unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
_MAX_NEWTON_ITERATIONS = 200


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit an OLS regression of ``target`` on ``features`` and an intercept within each group.

    Incomplete rows and groups without a unique solution are dropped. Returns ``n``, ``intercept``,
    its classical standard error ``intercept_se``, ``slope_<feature>``, ``residual_ss``,
    ``residual_sd`` and ``r_squared``, which is null for a constant target.
    """
    columns = [*features, target]
    k = len(features)
    means = [F.avg(name) for name in columns]
    rows = [
        [F.covar_pop(*sorted((a, b))) for b in columns] + [m]
        for a, m in zip(columns, means)
    ]
    # Augment the covariance matrix with the means so the elimination also yields the intercept.
    augmented = F.array(*(F.array(*row) for row in [*rows, [*means, F.lit(-1.0)]]))
    moments = (
        df.dropna(subset=columns)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            is_non_constant(F.col(target)).alias("target_varies"),
            augmented.alias("moments"),
        )
    )
    # Exploding a one-element array stops Spark from re-evaluating the elimination in the filter.
    fits = moments.withColumn(
        "solved", F.explode(F.array(_gauss_jordan_eliminate(F.col("moments"), k)))
    )

    n, solved = F.col("n"), F.col("solved")
    residual_var = F.greatest(solved[k][k], F.lit(0.0))
    residual_sd = F.when(n > k + 1, F.sqrt(F.try_divide(n * residual_var, n - k - 1)))
    r_squared = 1 - F.try_divide(residual_var, F.col("moments")[k][k])
    return fits.filter(solved[k][k].isNotNull()).select(
        *keys,
        "n",
        solved[k][k + 1].alias("intercept"),
        (residual_sd * F.sqrt(-solved[k + 1][k + 1] / n)).alias("intercept_se"),
        *(solved[i][k].alias(f"slope_{name}") for i, name in enumerate(features)),
        (n * residual_var).alias("residual_ss"),
        residual_sd.alias("residual_sd"),
        F.when(F.col("target_varies"), r_squared).alias("r_squared"),
    )


def _gauss_jordan_eliminate(moments: Column, k: int) -> Column:
    """Run Gauss-Jordan elimination on the first ``k`` columns; all null if they are collinear."""

    def eliminate_column(matrix: Column, p: Column) -> Column:
        mean_square = moments[p][p] + F.pow(moments[p][k + 1], 2)
        pivot = F.when(
            matrix[p][p] > _COLLINEARITY_TOLERANCE * mean_square, matrix[p][p]
        )

        def reduce_row(row: Column, i: Column) -> Column:
            def reduce_cell(cell: Column, pivot_row_cell: Column) -> Column:
                return F.when(i == p, cell / pivot).otherwise(
                    cell - row[p] / pivot * pivot_row_cell
                )

            return F.zip_with(row, matrix[p], reduce_cell)

        return F.transform(matrix, reduce_row)

    return F.aggregate(F.sequence(F.lit(0), F.lit(k - 1)), moments, eliminate_column)


def cross_products(
    df: DataFrame, key: str, terms: Sequence[Column]
) -> dict[object, np.ndarray]:
    """Collect the Gram matrix of ``terms`` per ``key``. For low-cardinality keys, such as years."""
    vectors = df.select(key, F.array(*terms).alias("terms"))
    sums = (
        vectors.select("*", F.posexplode("terms").alias("i", "term"))
        .groupBy(key, "i")
        .agg(*(F.sum(F.col("term") * F.col("terms")[j]) for j in range(len(terms))))
    )
    matrices: dict[object, np.ndarray] = {}
    for group, i, *row in sums.collect():
        matrices.setdefault(group, np.zeros((len(terms), len(terms))))[i] = row
    return matrices


def fit_ridge(gram_matrix: np.ndarray, penalty: float | np.ndarray) -> np.ndarray:
    """Return the intercept and slopes that minimize MSE plus ``penalty`` times squared slopes.

    ``gram_matrix`` holds the cross products of a constant 1, the features and the target, in order.
    """
    moments = gram_matrix / gram_matrix[0, 0]
    penalties = np.append(0.0, np.broadcast_to(penalty, len(moments) - 2))
    return np.linalg.solve(moments[:-1, :-1] + np.diag(penalties), moments[:-1, -1])


def linear_score(coefficients: np.ndarray, features: Sequence[str]) -> Column:
    """Return the linear predictor, using the first coefficient as the intercept."""
    intercept, *slopes = coefficients.tolist()
    return sum(
        (slope * F.col(name) for slope, name in zip(slopes, features)), F.lit(intercept)
    )


def sigmoid(score: Column) -> Column:
    """Convert a score to a probability with the logistic function."""
    return 1 / (1 + F.exp(-score))


def fit_logistic_regression(
    df: DataFrame, label_col: str, features: Sequence[str], penalty: float
) -> np.ndarray | None:
    """Fit the intercept and slopes minimizing mean log loss plus ``penalty`` times squared slopes.

    Newton's method reaches machine precision in a few passes over ``df``, which should be
    materialized. Returns ``None`` unless the boolean ``label_col`` contains both classes.
    """
    label = F.col(label_col).cast("double")
    base_rate = df.agg(F.avg(label)).first()[0]
    if base_rate in (None, 0, 1):
        return None

    penalty_matrix = np.diag([0.0] + [2 * penalty] * len(features))
    best_coefs = np.append(np.log(base_rate / (1 - base_rate)), np.zeros(len(features)))
    best_loss = np.inf
    step = np.zeros_like(best_coefs)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        trial_coefs = best_coefs + step
        loss, gradient, hessian = _log_loss(df, label, features, trial_coefs)
        loss += trial_coefs @ penalty_matrix @ trial_coefs / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        step = -np.linalg.solve(
            hessian + penalty_matrix, gradient + penalty_matrix @ trial_coefs
        )
        # Convergence is quadratic, so the remaining error is about the square of the step.
        if np.abs(step).max() < 1e-5:
            return best_coefs + step
    raise RuntimeError("the logistic regression did not converge")


def _log_loss(
    df: DataFrame, label: Column, features: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian in one pass."""
    score = F.col("score")
    probability = sigmoid(score)
    softplus = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))
    scored = df.withColumn("score", linear_score(coefficients, features)).withColumns(
        {
            "loss": softplus - label * score,
            "error": probability - label,
            "curvature": probability * (1 - probability),
        }
    )
    terms = [F.lit(1.0), *map(F.col, features)]
    error = F.col("error")
    curvature = F.col("curvature")
    loss, *means = scored.agg(
        F.avg("loss"),
        *(F.avg(error * term) for term in terms),
        *(F.avg(curvature * a * b) for a, b in combinations_with_replacement(terms, 2)),
    ).first()
    upper_hessian = np.zeros((len(terms), len(terms)))
    upper_hessian[np.triu_indices(len(terms))] = means[len(terms) :]
    return (
        loss,
        np.array(means[: len(terms)]),
        upper_hessian + np.triu(upper_hessian, 1).T,
    )
