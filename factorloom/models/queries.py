"""Query entry points that fit each model from a folder of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.config import DEFAULT_CONFIG, PanelConfig
from factorloom.models import forecasts, styles
from factorloom.models.completion import impute_scores
from factorloom.models.fixed_effects import fit_two_way_fixed_effects
from factorloom.models.latent_factors import fit_latent_factors
from factorloom.models.minimum_variance import compute_min_variance_weights
from factorloom.models.risk_model import fit_risk_model
from factorloom.models.robust_beta import fit_huber_betas
from factorloom.models.stock_years import find_peers_by_returns
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.flow import ResearchFlow
from factorloom.research.market import daily_returns, market_series
from factorloom.research.pricing import estimate_yearly_loadings
from factorloom.research.scores import build_rank_features, compute_rank_scores
from factorloom.sources.scratch import materialize, new_scratch_path
from factorloom.sources.sinks import create_table


def _build_features(
    spark: SparkSession, folder: str, config: PanelConfig, names: list[str]
) -> DataFrame:
    flow = ResearchFlow.open(spark, folder, config)
    return build_rank_features(flow.month_ends, flow.cross_sections, names)


def approx_return_peers(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the five stocks with the most similar returns for each stock and year."""
    returns = daily_returns(ResearchFlow.open(spark, folder, config).stock_days)
    return find_peers_by_returns(returns, market_series(returns))


def robust_market_beta(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each stock's yearly market beta, downweighting bad ticks and limit moves."""
    flow = ResearchFlow.open(spark, folder, config)
    return fit_huber_betas(flow.returns, flow.market)


def latent_return_factors(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Return yearly loadings on three latent factors; write the factors to ``<output>/factors``."""
    flow = ResearchFlow.open(spark, folder, config)
    loadings, factors = fit_latent_factors(daily_returns(flow.stock_days))
    create_table(factors, f"{output or new_scratch_path(spark, 'latent')}/factors")
    return loadings


def fixed_effects_slopes(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate how each characteristic predicts returns, with stock and month fixed effects."""
    flow = ResearchFlow.open(spark, folder, config)
    return fit_two_way_fixed_effects(flow.standardized, flow.config.output_years)


def characteristic_components(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the three leading principal components of the characteristics."""
    return styles.principal_components(
        _build_features(spark, folder, config, CHARACTERISTICS)
    )


def style_clusters(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster stock-months into six styles by size, earnings yield, ROE, volatility and turnover."""
    return styles.cluster_styles(
        _build_features(spark, folder, config, styles.STYLE_FEATURES)
    )


def walk_forward_return_forecast(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast next month's returns with a linear model refitted each year on prior data only."""
    features = _build_features(spark, folder, config, CHARACTERISTICS)
    return forecasts.walk_forward_forecast(materialize(features))


def nonlinear_return_forecast(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast next month's returns with quadratic and interaction terms, scored on later months."""
    features = _build_features(spark, folder, config, CHARACTERISTICS)
    return forecasts.quadratic_forecast(materialize(features))


def loss_probability(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the probability that each company reports a recurring loss one year later."""
    return forecasts.predict_loss_probabilities(
        ResearchFlow.open(spark, folder, config).factors
    )


def minimum_variance_portfolio(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build each year's fully invested long-only portfolio that minimizes three-factor variance."""
    flow = ResearchFlow.open(spark, folder, config)
    factors = materialize(flow.factor_returns)
    return compute_min_variance_weights(
        estimate_yearly_loadings(flow.returns, factors), flow.universe, factors
    )


def characteristic_risk_model(
    spark: SparkSession,
    folder: str,
    config: PanelConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Estimate each stock's month-end common and specific risk from the characteristics.

    Writes the fitted model to ``<output>/factor_returns`` and ``<output>/factor_covariances``.
    """
    flow = ResearchFlow.open(spark, folder, config)
    exposures = materialize(
        build_rank_features(flow.month_ends, flow.cross_sections, CHARACTERISTICS)
    )
    model = fit_risk_model(
        exposures, daily_returns(flow.stock_days), tasks=flow.day_buckets
    )
    output = output or new_scratch_path(spark, "risk")
    create_table(model.factor_returns, f"{output}/factor_returns")
    create_table(model.covariances, f"{output}/factor_covariances")
    return model.risks


def complete_characteristics(
    spark: SparkSession, folder: str, config: PanelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all rank scores with missing values imputed, holding out 10% for validation."""
    flow = ResearchFlow.open(spark, folder, config)
    scores = compute_rank_scores(flow.month_ends, flow.cross_sections, CHARACTERISTICS)
    return impute_scores(scores, hold_out_every=10)
