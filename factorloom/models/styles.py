"""Principal component analysis and k-means clustering of stock characteristics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.clustering import k_means
from factorloom.operators.regression import cross_products
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.monthly import STOCK_MONTH_KEY
from factorloom.sources.scratch import create_local_dataframe, materialize

STYLE_FEATURES = ["size", "ep", "roe", "volatility", "turnover"]


def principal_components(features: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the loadings of the leading principal components of the pooled features.

    Each component is signed so that its largest loading by magnitude is positive. The result is
    empty if all features have zero variance.
    """
    terms = [F.lit(1.0), *map(F.col, CHARACTERISTICS)]
    gram_by_year = cross_products(
        features.withColumn("year", F.year("month_start")), "year", terms
    )
    gram = sum(
        (gram_by_year[year] for year in sorted(gram_by_year)),
        np.zeros((len(terms), len(terms))),
    )
    n, sums = max(gram[0, 0], 1), gram[0, 1:]
    scatter = gram[1:, 1:] - np.outer(sums, sums) / n

    rows = []
    if scatter.trace() > 0:
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        for component in range(1, n_components + 1):
            vector, variance_share = (
                eigenvectors[:, -component],
                eigenvalues[-component] / scatter.trace(),
            )
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, name, value, variance_share)
                for name, value in zip(CHARACTERISTICS, loadings)
            ]
    schema = (
        "component int, characteristic string, loading double, variance_share double"
    )
    return create_local_dataframe(features.sparkSession, rows, schema)


def cluster_styles(features: DataFrame, n_styles: int = 6) -> DataFrame:
    """Cluster stock-months with k-means on their ``STYLE_FEATURES`` rank scores."""
    points = materialize(features.select(*STOCK_MONTH_KEY, *STYLE_FEATURES))
    return k_means(points, STYLE_FEATURES, n_styles, low=-0.5, high=0.5).drop(
        *STYLE_FEATURES
    )
