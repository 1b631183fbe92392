"""Asset pricing regressions: characteristic premia, strategy alphas and stock factor loadings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import month_index
from factorloom.functions.numeric import NOISE_TOLERANCE, snap_to_zero, is_non_constant
from factorloom.operators.axis import slot_lag
from factorloom.operators.regression import fit_least_squares
from factorloom.operators.reshape import to_wide
from factorloom.research.factors import FACTORS, compound_by_month
from factorloom.research.monthly import STOCK_MONTH_KEY
from factorloom.research.scores import CROSS_SECTION_KEY, MIN_STOCKS

JOINT_PREDICTORS = ["size", "ep", "bm", "reversal"]
MIN_OBSERVATIONS = 6
MIN_DAYS_PER_YEAR = 120
# Number of monthly autocorrelation lags in a premium's Newey-West standard error.
SERIAL_LAGS = 4
# Tolerance for numerical noise in loadings and residuals when a stock is itself a factor portfolio.
_LOADING_TOLERANCE = 1e-8


def estimate_joint_monthly_slopes(standardized: DataFrame) -> DataFrame:
    """Regress next month's return on the z-scores of ``JOINT_PREDICTORS`` for each month."""
    scores = to_wide(
        standardized.filter(F.col("characteristic").isin(JOINT_PREDICTORS)),
        [*STOCK_MONTH_KEY, "next_ret"],
        "characteristic",
        "z_score",
        {name: name for name in JOINT_PREDICTORS},
    )
    fits = fit_least_squares(scores, ["month_start"], "next_ret", JOINT_PREDICTORS)
    slope_cols = [f"slope_{name}" for name in JOINT_PREDICTORS]
    return fits.filter(F.col("n") >= MIN_OBSERVATIONS).select(
        "month_start",
        F.col("n").alias("n_stocks"),
        "intercept",
        *slope_cols,
        "r_squared",
    )


def estimate_premia(standardized: DataFrame) -> DataFrame:
    """Estimate each characteristic's Fama-MacBeth premium, with a Newey-West standard error."""
    is_estimable = (F.count("*") >= MIN_STOCKS) & is_non_constant(F.col("z_score"))
    slopes = (
        standardized.dropna(subset=["z_score", "next_ret"])
        .groupBy(*CROSS_SECTION_KEY)
        .agg(F.when(is_estimable, F.regr_slope("next_ret", "z_score")).alias("slope"))
        .filter(F.isnotnull("slope"))
    )
    mean_slope = F.avg("slope").over(Window.partitionBy("characteristic"))
    demeaned_slopes = slopes.withColumns(
        {
            "month_no": month_index("month_start"),
            "deviation": F.col("slope") - mean_slope,
        }
    )
    weighted_lag_sum = F.col("deviation")
    for lag in range(1, SERIAL_LAGS + 1):
        lagged_deviation = F.coalesce(
            slot_lag("deviation", ["characteristic"], "month_no", lag), F.lit(0.0)
        )
        weighted_lag_sum += 2 * (1 - lag / (SERIAL_LAGS + 1)) * lagged_deviation
    std_error = F.sqrt(F.greatest(F.sum("product"), F.lit(0.0))) / F.count("*")
    return (
        demeaned_slopes.withColumn("product", F.col("deviation") * weighted_lag_sum)
        .groupBy("characteristic")
        .agg(
            F.count("*").alias("n_months"),
            F.avg("slope").alias("premium"),
            F.when(is_non_constant(F.col("slope")), std_error)
            .otherwise(0.0)
            .alias("std_error"),
        )
        .filter(F.col("n_months") >= 2)
        .withColumn("t_stat", F.try_divide("premium", "std_error"))
    )


def _beta_columns() -> dict[str, Column]:
    return {f"beta_{name}": F.col(f"slope_{name}") for name in FACTORS}


def estimate_alphas(spreads: DataFrame, factor_returns: DataFrame) -> DataFrame:
    """Estimate the three-factor alpha and betas of each characteristic's monthly spread."""
    monthly_factors = compound_by_month(factor_returns, FACTORS)
    realized_spreads = spreads.withColumn("month_start", F.add_months("month_start", 1))
    observations = realized_spreads.join(F.broadcast(monthly_factors), "month_start")
    fits = fit_least_squares(observations, ["characteristic"], "spread", FACTORS)
    alpha_t = F.when(
        F.col("residual_ss") >= NOISE_TOLERANCE,
        F.try_divide("intercept", "intercept_se"),
    )
    return fits.filter(F.col("n") >= MIN_OBSERVATIONS).select(
        "characteristic",
        F.col("n").alias("n_months"),
        F.col("intercept").alias("alpha"),
        alpha_t.alias("alpha_t"),
        *(beta.alias(name) for name, beta in _beta_columns().items()),
    )


def estimate_yearly_loadings(
    returns: DataFrame, factor_returns: DataFrame
) -> DataFrame:
    """Estimate three-factor loadings and idiosyncratic volatility per stock and year."""
    observations = returns.join(F.broadcast(factor_returns), "trade_date")
    group_keys = ["stock_id", "year"]
    fits = fit_least_squares(
        observations.withColumn("year", F.year("trade_date")),
        group_keys,
        "ret",
        FACTORS,
    )
    estimates = {
        "alpha": F.col("intercept"),
        **_beta_columns(),
        "residual_sd": F.col("residual_sd"),
    }
    return fits.filter(F.col("n") >= MIN_DAYS_PER_YEAR).select(
        *group_keys,
        F.col("n").cast("int").alias("n_days"),
        *(
            snap_to_zero(value, _LOADING_TOLERANCE).alias(name)
            for name, value in estimates.items()
        ),
    )
