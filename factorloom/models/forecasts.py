"""Forecasts of next month's return and of next year's losses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import clip
from factorloom.operators.regression import (
    cross_products,
    linear_score,
    fit_logistic_regression,
    fit_ridge,
    sigmoid,
)
from factorloom.operators.vectors import (
    columns_to_cells,
    map_vectors,
    register_pickle_by_value,
    sum_vectors,
)
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.monthly import STOCK_MONTH_KEY
from factorloom.sources.schemas import REPORT_KEY
from factorloom.sources.scratch import create_local_dataframe, materialize

register_pickle_by_value(__name__)

FIRST_TEST_YEAR = 2023
MIN_TRAINING_ROWS = 24
LOSS_FEATURES = ["roe", "investment", "accrual_component", "noa"]

_LINEAR_PENALTY = 1e-3
# Penalty grid for the quadratic terms, from a nearly linear model to a nearly unregularized one.
_QUADRATIC_PENALTIES = (1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4)


def walk_forward_forecast(features_df: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Forecast each year's returns with a ridge regression trained on all earlier years.

    Cross products are additive, so one pass fits every year's model. ``features_df`` is read twice.
    """
    panel_df = features_df.withColumn("year", F.year("month_start"))
    has_label = F.isnotnull("next_ret")
    terms = [F.lit(1.0), *map(F.col, CHARACTERISTICS), F.col("next_ret")]
    gram_by_year = cross_products(
        panel_df, "year", [F.when(has_label, term).otherwise(0.0) for term in terms]
    )

    models = []
    cumulative_gram = np.zeros((len(terms), len(terms)))
    for year, gram in sorted(gram_by_year.items()):
        n_train = int(cumulative_gram[0, 0])
        if n_train >= MIN_TRAINING_ROWS:
            models.append((year, n_train, fit_ridge(cumulative_gram, penalty)))
        cumulative_gram += gram

    schema = "year int, n_train bigint, model array<double>"
    models_df = create_local_dataframe(features_df.sparkSession, models, schema)
    forecast = sum(F.col("model")[i] * term for i, term in enumerate(terms[:-1]))
    return panel_df.join(F.broadcast(models_df), "year").select(
        *STOCK_MONTH_KEY, "n_train", forecast.alias("forecast"), "next_ret"
    )


def quadratic_forecast(
    features_df: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Forecast returns from the features, their squares and all pairwise interactions.

    The model is trained on labeled rows before ``first_test_year``. Returns are mostly noise, so
    the nonlinear terms get a separate penalty, chosen by leave-one-year-out cross-validation.
    ``features_df`` is read twice.
    """
    year = F.year("month_start")
    n_features = len(CHARACTERISTICS)
    fold = F.when(F.isnull("next_ret"), "unlabeled").when(
        year < first_test_year, "train"
    )
    panel_df = features_df.withColumn("fold", fold.otherwise("test"))
    output_cols = [*STOCK_MONTH_KEY, "fold", "next_ret"]

    def compute_gram(_: int, matrix: np.ndarray) -> np.ndarray:
        terms = np.column_stack(
            [_quadratic_terms(matrix[:, :n_features]), matrix[:, n_features]]
        )
        return terms.T @ terms

    train_df = panel_df.filter(F.col("fold") == "train")
    train_vectors_df = train_df.select(
        year.alias("year"), columns_to_cells([*CHARACTERISTICS, "next_ret"])
    )
    gram_by_year = sum_vectors(train_vectors_df, "year", n_features + 1, compute_gram)
    if not gram_by_year:
        return panel_df.select(
            *output_cols, F.lit(None).cast("double").alias("forecast")
        )
    gram_dim = _quadratic_terms(np.zeros((1, n_features))).size + 1
    model = _fit_ridge_cv(
        [gram_by_year[key].reshape(gram_dim, gram_dim) for key in sorted(gram_by_year)],
        n_features,
    )

    def predict(_: str, matrix: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a row sum does not depend on the row's position in the batch.
        return np.ascontiguousarray(_quadratic_terms(matrix) * model).sum(
            axis=1, keepdims=True
        )

    vectors_df = panel_df.select(*output_cols, columns_to_cells(CHARACTERISTICS))
    return map_vectors(vectors_df, "fold", n_features, predict, ["forecast"])


def _quadratic_terms(x: np.ndarray) -> np.ndarray:
    i, j = np.triu_indices(x.shape[1])
    return np.column_stack([np.ones(len(x)), x, x[:, i] * x[:, j]])


def _fit_ridge_cv(yearly_grams: list[np.ndarray], n_linear: int) -> np.ndarray:
    total_gram = sum(yearly_grams)

    def fit(gram: np.ndarray, quadratic_penalty: float) -> np.ndarray:
        penalties = np.full(len(total_gram) - 2, quadratic_penalty)
        penalties[:n_linear] = _LINEAR_PENALTY
        return fit_ridge(gram, penalties)

    def compute_cv_error(quadratic_penalty: float) -> float:
        error = 0.0
        for holdout_gram in yearly_grams:
            residual_weights = np.append(
                -fit(total_gram - holdout_gram, quadratic_penalty), 1.0
            )
            error += residual_weights @ holdout_gram @ residual_weights
        return error

    if len(yearly_grams) == 1:
        return fit(total_gram, max(_QUADRATIC_PENALTIES))
    return fit(total_gram, min(_QUADRATIC_PENALTIES, key=compute_cv_error))


def predict_loss_probabilities(
    factors_df: DataFrame, penalty: float = 1e-4, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict each report's probability of a recurring loss a year later by logistic regression."""
    reports_df = materialize(
        factors_df.select(*REPORT_KEY, "recurring_profit", *LOSS_FEATURES)
    )
    labels_df = reports_df.select(
        "stock_id",
        F.col("period_end").alias("year_later"),
        (F.col("recurring_profit") < 0).alias("next_loss"),
    )
    in_training = F.isnotnull("next_loss") & (F.year("period_end") < first_test_year)
    clipped_features = [
        F.coalesce(clip(F.col(c), -1.0, 1.0), F.lit(0.0)).alias(c)
        for c in LOSS_FEATURES
    ]
    features_df = materialize(
        reports_df.withColumn("year_later", F.add_months("period_end", 12))
        .join(labels_df, ["stock_id", "year_later"], "left")
        .select(
            *REPORT_KEY,
            "next_loss",
            in_training.alias("in_training"),
            *clipped_features,
        )
    )
    train_df = features_df.filter(F.col("in_training"))
    model = fit_logistic_regression(train_df, "next_loss", LOSS_FEATURES, penalty)
    probability = (
        F.lit(None) if model is None else sigmoid(linear_score(model, LOSS_FEATURES))
    )
    return features_df.withColumn("probability", probability.cast("double")).drop(
        *LOSS_FEATURES
    )
