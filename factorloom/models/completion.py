"""Imputation of missing rank scores, so that models receive a complete panel.

Characteristics are persistent and correlated. Each score is therefore regressed on the stock's last
observed scores from earlier months, however old, and on its other scores for the same month,
forward-filled where they are also missing. Each month's models are fitted on an expanding window
up to and including that month, which avoids look-ahead bias.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numeric import clip, dot_product
from factorloom.operators.vectors import (
    columns_to_cells,
    register_pickle_by_value,
    sum_vectors,
)
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.monthly import STOCK_MONTH_KEY
from factorloom.sources.schemas import STOCK_KEY
from factorloom.sources.scratch import create_local_dataframe, materialize

register_pickle_by_value(__name__)

CHARACTERISTIC_NAMES = sorted(CHARACTERISTICS)


def impute_scores(
    scores_df: DataFrame, hold_out_every: int | None = None, penalty: float = 1.0
) -> DataFrame:
    """Return ``role``, ``score`` and ``filled_score`` per stock-month and characteristic.

    ``scores_df`` has one column per characteristic, ranging from -0.5 to 0.5 and null if ``missing``.
    With ``hold_out_every=n``, one in n observed scores is ``held_out`` and imputed as if missing,
    to measure imputation accuracy. The rest are ``known`` and pass through unchanged.
    """
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy("month_start")
    history_window = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    entries, current_cols, lagged_cols = [], {}, {}
    for index, name in enumerate(CHARACTERISTIC_NAMES, 1):
        role = _assign_role(name, index, hold_out_every)
        known_score = current_cols[f"known_{name}"] = F.when(
            role == "known", F.col(name)
        )
        last_score = F.last(known_score, ignorenulls=True).over(history_window)
        lagged_cols[f"last_{name}"] = F.coalesce(last_score, F.lit(0.0))
        entries.append(F.struct(role.alias("role"), F.col(name).alias("score")))
    columns = {"entries": F.array(*entries), **current_cols, **lagged_cols}
    panel_df = materialize(
        scores_df.withColumns(columns).select(*STOCK_MONTH_KEY, *columns)
    )

    vectors_df = panel_df.sortWithinPartitions("month_start").select(
        "*", columns_to_cells([*current_cols, *lagged_cols])
    )
    monthly_products = sum_vectors(
        vectors_df,
        "month_start",
        2 * len(CHARACTERISTIC_NAMES),
        _observed_cross_products,
    )
    models, cumulative_products = [], 0.0
    for month in sorted(monthly_products):
        cumulative_products += monthly_products[month]
        models.append((month, _fit_ridge_slopes(cumulative_products, penalty).tolist()))
    # One small coefficient matrix per month, regardless of the number of stocks.
    schema = "month_start date, slopes array<array<double>>"
    models_df = create_local_dataframe(scores_df.sparkSession, models, schema)

    features = F.array(*map(F.coalesce, current_cols, lagged_cols), *lagged_cols)
    estimates = F.transform(
        "slopes", lambda slopes: dot_product(slopes, F.col("features"))
    )
    joined_df = panel_df.withColumn("features", features).join(
        F.broadcast(models_df), "month_start"
    )
    estimates_df = joined_df.select("*", F.posexplode(estimates).alias("i", "estimate"))
    entry = F.col("entries")[F.col("i")]
    score_if_known = F.when(entry["role"] == "known", entry["score"])
    return estimates_df.select(
        *STOCK_MONTH_KEY,
        F.lit(CHARACTERISTIC_NAMES)[F.col("i")].alias("characteristic"),
        entry["role"].alias("role"),
        entry["score"].alias("score"),
        score_if_known.otherwise(clip(F.col("estimate"), -0.5, 0.5)).alias(
            "filled_score"
        ),
    )


def _assign_role(name: str, index: int, hold_out_every: int | None) -> Column:
    role = F.when(F.isnull(name), "missing")
    if hold_out_every:
        holdout_key = (
            F.col("stock_id") % hold_out_every + F.month("month_start") + index
        )
        role = role.when(holdout_key % hold_out_every == 0, "held_out")
    return role.otherwise("known")


def _observed_cross_products(month: object, cells: np.ndarray) -> np.ndarray:
    """Compute feature cross products per characteristic, over the rows where it is observed."""
    current, lagged = np.hsplit(cells, 2)
    features = np.hstack([np.where(np.isnan(current), lagged, current), lagged])
    return np.array(
        [features[is_known].T @ features[is_known] for is_known in ~np.isnan(current.T)]
    )


def _fit_ridge_slopes(products: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge regression of each current score on all other features. Its own slope is zero."""
    n_features = 2 * len(CHARACTERISTIC_NAMES)
    slopes = np.zeros((len(CHARACTERISTIC_NAMES), n_features))
    for target, gram in enumerate(products.reshape(-1, n_features, n_features)):
        is_predictor = np.arange(n_features) != target
        regularized_gram = gram[np.ix_(is_predictor, is_predictor)] + penalty * np.eye(
            n_features - 1
        )
        slopes[target, is_predictor] = np.linalg.solve(
            regularized_gram, gram[is_predictor, target]
        )
    return slopes
