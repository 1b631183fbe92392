"""GRS test that a factor model's alphas are jointly zero (Gibbons, Ross and Shanken, 1989)."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import compound_return
from factorloom.operators.dedupe import keep_last
from factorloom.operators.groups import forward_fill
from factorloom.research.factors import FACTORS, compound_by_month
from factorloom.sources.scratch import create_local_dataframe, materialize

MODELS = {"three_factor": FACTORS, "four_factor": [*FACTORS, "pmo"]}

_MAX_CONDITION_NUMBER = 1e10
_RESULT_SCHEMA = """model string, n_portfolios int, n_months bigint,
    mean_abs_alpha double, f_stat double, p_value double"""


def monthly_risk_free_rates(rates: DataFrame, months: DataFrame) -> DataFrame:
    """Compound daily risk-free rates into monthly ``interest``, forward-filling missing days."""
    latest_rates = keep_last(rates.dropna(subset="rate"), ["day"], "seq")
    calendar_day = F.explode(F.sequence("month_start", F.last_day("month_start")))
    daily_rates = months.select("month_start", calendar_day.alias("day")).join(
        latest_rates, "day", "full"
    )
    filled_rates = (
        forward_fill(daily_rates, [], ["day"], ["rate"])
        .dropna(subset="month_start")
        .fillna(0.0)
    )
    return filled_rates.groupBy("month_start").agg(
        compound_return(F.col("rate")).alias("interest")
    )


def joint_alpha_tests(
    spreads: DataFrame,
    three_factors: DataFrame,
    turnover_factor: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Run the GRS test for each model on the months that have every spread and all four factors.

    The market return is in excess of the risk-free rate. The tests run on the driver, on just one
    value per month for each characteristic and factor.
    """
    monthly_factors = compound_by_month(three_factors, FACTORS)
    monthly_factors = materialize(
        monthly_factors.join(compound_by_month(turnover_factor, ["pmo"]), "month_start")
    )
    factors_with_rates = monthly_factors.join(
        monthly_risk_free_rates(rates, monthly_factors), "month_start"
    )
    factors_pdf = (
        factors_with_rates.withColumn("mkt", F.col("mkt") - F.col("interest"))
        .toArrow()
        .to_pandas()
    )
    spreads_pdf = (
        spreads.withColumn("month_start", F.add_months("month_start", 1))
        .toArrow()
        .to_pandas()
    )
    wide_pdf = spreads_pdf.pivot(
        index="month_start", columns="characteristic", values="spread"
    )
    sample_pdf = (
        pd.concat([wide_pdf, factors_pdf.set_index("month_start")], axis=1)
        .dropna()
        .sort_index()
    )
    returns = sample_pdf[wide_pdf.columns].to_numpy(float)
    rows = [
        (
            model,
            wide_pdf.shape[1],
            len(sample_pdf),
            *grs_test(returns, sample_pdf[factor_names].to_numpy(float)),
        )
        for model, factor_names in MODELS.items()
    ]
    return create_local_dataframe(spreads.sparkSession, rows, _RESULT_SCHEMA)


def grs_test(returns: np.ndarray, factors: np.ndarray) -> tuple[float | None, ...]:
    """Return the mean absolute alpha, F statistic and p-value.

    All three are None if there are no portfolios, too few months or collinear series.
    """
    (n_months, n), k = returns.shape, factors.shape[1]
    if not n or n_months <= n + k:
        return None, None, None
    design_matrix = np.column_stack([np.ones(n_months), factors])
    coefficients = np.linalg.lstsq(design_matrix, returns)[0]
    alphas = coefficients[0]
    factor_means = factors.mean(axis=0)
    deviations = returns - design_matrix @ coefficients, factors - factor_means
    residual_cov, factor_cov = covariances = [d.T @ d / n_months for d in deviations]
    if max(map(np.linalg.cond, covariances)) > _MAX_CONDITION_NUMBER:
        return None, None, None
    alpha_quad_form = alphas @ np.linalg.solve(residual_cov, alphas)
    f_stat = (
        (n_months - n - k)
        / n
        * alpha_quad_form
        / (1 + factor_means @ np.linalg.solve(factor_cov, factor_means))
    )
    return (
        np.abs(alphas).mean(),
        f_stat,
        f_survival_function(f_stat, n, n_months - n - k),
    )


def f_survival_function(
    value: float, numerator_dof: int, denominator_dof: int
) -> float:
    """Return the probability that an F-distributed variable exceeds ``value``."""
    return _incomplete_beta(
        denominator_dof / (denominator_dof + numerator_dof * value),
        denominator_dof / 2,
        numerator_dof / 2,
    )


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function by its power series.

    Uses the symmetry relation for large ``x`` so that the terms decrease from the start.
    """
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2) + 1e-12:
        return 1 - _incomplete_beta(1 - x, b, a)
    total = term = 1.0
    for n in count():
        term *= x * (a + b + n) / (a + 1 + n)
        total += term
        if term < 1e-17 * total:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total / a * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta)
