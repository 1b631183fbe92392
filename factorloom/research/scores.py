"""Cross-sectional standardization, ranking and correlation of stock characteristics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import clip, correlation, snap_to_zero
from factorloom.operators.groups import GroupStrategy
from factorloom.operators.quantiles import with_percentiles
from factorloom.operators.reshape import to_long, to_wide
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.research.monthly import STOCK_MONTH_KEY, prepare_for_ranking
from factorloom.sources.schemas import STOCK_DAY_KEY

CROSS_SECTION_KEY = ["month_start", "characteristic"]
WINSORIZE_QUANTILES = {"clip_low": 0.01, "clip_high": 0.99}
# Minimum number of stocks required to estimate a slope or a correlation.
MIN_STOCKS = 3


def unpivot_characteristics(month_ends: DataFrame) -> DataFrame:
    """Unpivot non-null characteristics by stock and month, keeping ``size`` and ``next_ret``."""
    id_cols = [*STOCK_MONTH_KEY, "size", "next_ret"]
    long_df = to_long(
        month_ends, id_cols, CHARACTERISTICS, "characteristic", "raw_value"
    )
    return long_df.filter(F.isnotnull("raw_value"))


def standardize(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Add the winsorized value (``clipped``), its ``z_score`` and a ``rank_score``."""
    ranked = strategy.mean_rank(df, CROSS_SECTION_KEY, "raw_value", "stock_id")
    with_bounds = with_percentiles(
        ranked, strategy, CROSS_SECTION_KEY, "raw_value", **WINSORIZE_QUANTILES
    )
    low, high = map(F.col, WINSORIZE_QUANTILES)
    clipped = with_bounds.withColumn("clipped", clip(F.col("raw_value"), low, high))
    with_stats = strategy.attach(
        clipped, CROSS_SECTION_KEY, mean=F.avg("clipped"), sd=F.stddev_samp("clipped")
    )
    z_score = F.when(
        low < high, snap_to_zero(F.try_divide(F.col("clipped") - F.col("mean"), "sd"))
    )
    rank_score = F.col("mean_rank") / (F.col("n") + 1) - 0.5
    return with_stats.select(
        *df.columns, "clipped", z_score.alias("z_score"), rank_score.alias("rank_score")
    )


def compute_percentile_ranks(
    latest_panel: DataFrame, strategy: GroupStrategy
) -> DataFrame:
    """Compute each characteristic's daily percentile ranks among stocks with a non-null value."""
    values = prepare_for_ranking(latest_panel).select(*STOCK_DAY_KEY, *CHARACTERISTICS)
    ranks = strategy.rank_shares(values, "trade_date", CHARACTERISTICS, "stock_id")
    return ranks.withColumnsRenamed({name: f"{name}_rank" for name in CHARACTERISTICS})


def compute_rank_scores(
    month_ends: DataFrame, strategy: GroupStrategy, columns: Sequence[str]
) -> DataFrame:
    """Return ``next_ret`` and the rank scores of ``columns`` per stock-month, preserving nulls."""
    values = month_ends.select(*STOCK_MONTH_KEY, "next_ret", *columns)
    ranks = strategy.rank_shares(values, "month_start", columns, "stock_id", spare=1)
    return ranks.withColumns({name: F.col(name) - 0.5 for name in columns})


def build_rank_features(
    month_ends: DataFrame, strategy: GroupStrategy, columns: Sequence[str]
) -> DataFrame:
    """Compute rank scores and fill null scores with the neutral value 0."""
    return compute_rank_scores(month_ends, strategy, columns).fillna(
        0.0, subset=list(columns)
    )


def neutralize_size(standardized: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Return the residuals of monthly cross-sectional regressions of z-scores on log size."""
    observations = standardized.filter(
        (F.col("characteristic") != "size")
        & F.isnotnull("z_score")
        & (F.col("size") > 0)
    ).withColumn("log_size", F.log("size"))
    fitted = strategy.attach(
        observations,
        CROSS_SECTION_KEY,
        n=F.count("*"),
        smallest=F.min("log_size"),
        largest=F.max("log_size"),
        mean_size=F.avg("log_size"),
        mean_score=F.avg("z_score"),
        slope=F.regr_slope("z_score", "log_size"),
    ).filter((F.col("n") >= MIN_STOCKS) & (F.col("smallest") < F.col("largest")))
    size_effect = F.col("slope") * (F.col("log_size") - F.col("mean_size"))
    residual = F.col("z_score") - F.col("mean_score") - size_effect
    return fitted.select(
        *STOCK_MONTH_KEY,
        "characteristic",
        snap_to_zero(residual).alias("neutral_score"),
    )


def compute_information_coefficients(
    df: DataFrame, strategy: GroupStrategy
) -> DataFrame:
    """Compute each characteristic's monthly rank correlation with next-month returns (rank IC)."""
    observations = df.filter(F.isnotnull("next_ret"))
    for column in ("raw_value", "next_ret"):
        ranked = strategy.mean_rank(observations, CROSS_SECTION_KEY, column, "stock_id")
        observations = ranked.withColumn(column, F.col("mean_rank")).select(
            *observations.columns
        )
    monthly_ics = observations.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("n_stocks"),
        snap_to_zero(correlation(F.col("raw_value"), F.col("next_ret"))).alias(
            "rank_ic"
        ),
    )
    return monthly_ics.filter(F.col("n_stocks") >= MIN_STOCKS)


def compute_mean_correlations(standardized: DataFrame) -> DataFrame:
    """Average the monthly cross-sectional correlations of each pair of characteristics."""
    names = sorted(CHARACTERISTICS)
    columns = {name: name for name in names}
    wide_df = to_wide(
        standardized, STOCK_MONTH_KEY, "characteristic", "clipped", columns
    )
    pairs = (
        wide_df.select("month_start", F.array(*names).alias("clipped"))
        .select("*", F.posexplode("clipped").alias("a", "x"))
        .select("month_start", "a", "x", F.posexplode("clipped").alias("b", "y"))
        .filter((F.col("a") < F.col("b")) & F.isnotnull("x") & F.isnotnull("y"))
    )
    corr_expr = F.when(F.count("*") >= MIN_STOCKS, correlation(F.col("x"), F.col("y")))
    monthly_corrs = pairs.groupBy("month_start", "a", "b").agg(
        corr_expr.alias("correlation")
    )
    labels = [
        F.lit(names)[F.col(side)].alias(f"characteristic_{side}") for side in "ab"
    ]
    return (
        monthly_corrs.filter(F.isnotnull("correlation"))
        .groupBy(*labels)
        .agg(
            F.count("*").alias("n_months"),
            F.avg("correlation").alias("mean_correlation"),
        )
    )
