"""Single-characteristic portfolios: screens, quintiles and long-short spreads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numeric import (
    finite_or_null,
    positive_or_null,
    is_non_constant,
    weighted_mean,
)
from factorloom.operators.groups import GroupStrategy
from factorloom.operators.reshape import to_long
from factorloom.research.monthly import next_month_value
from factorloom.research.scores import CROSS_SECTION_KEY

QUINTILES = 5
WEIGHTINGS = {"equal": "equal_ret", "size": "weighted_ret"}
MIN_BOOTSTRAP_MONTHS = 12


def screen_value_stocks(latest_panel: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` traded stocks with the highest positive earnings yield per date.

    Spark applies the limit in each task before the shuffle, so no task receives a full cross-section.
    """
    candidates = latest_panel.filter(
        (finite_or_null(F.col("ep")) > 0) & (F.col("traded_value") > 0)
    )
    rank_window = Window.partitionBy("trade_date").orderBy(F.desc("ep"), "stock_id")
    ranked = candidates.withColumn("rank_no", F.row_number().over(rank_window))
    top_stocks = ranked.filter(F.col("rank_no") <= n)
    return top_stocks.select("trade_date", "rank_no", "stock_id", "ep", "bm", "size")


def assign_quintiles(
    characteristics: DataFrame, group_strategy: GroupStrategy
) -> DataFrame:
    """Add each stock's ``quintile``, dropping cross-sections with fewer than five stocks."""
    ranked = group_strategy.rank(
        characteristics, CROSS_SECTION_KEY, "raw_value", "stock_id"
    )
    quintile = F.ceil(QUINTILES * F.col("position") / F.col("n")).cast("int")
    return ranked.filter(F.col("n") >= QUINTILES).select(
        *characteristics.columns, quintile.alias("quintile")
    )


def quintile_returns(constituents: DataFrame) -> DataFrame:
    """Compute each portfolio's equal- and size-weighted returns in the month after formation."""
    return constituents.groupBy(*CROSS_SECTION_KEY, "quintile").agg(
        F.count("*").alias("n_stocks"),
        F.count("next_ret").alias("n_returns"),
        F.avg("next_ret").alias("equal_ret"),
        weighted_mean(F.col("next_ret"), positive_or_null(F.col("size"))).alias(
            "weighted_ret"
        ),
    )


def compute_quintile_transitions(constituents: DataFrame, last_date: date) -> DataFrame:
    """Compute month-to-month quintile transition frequencies; quintile 0 means a stock dropped out.

    Transitions from the month of ``last_date`` are excluded, since the next month is unknown.
    """
    next_quintile = next_month_value("quintile", ["stock_id", "characteristic"])
    transitions = (
        constituents.withColumn("to_quintile", F.coalesce(next_quintile, F.lit(0)))
        .filter(F.col("month_start") < last_date.replace(day=1))
        .groupBy(
            "characteristic", F.col("quintile").alias("from_quintile"), "to_quintile"
        )
        .agg(F.count("*").alias("n_moves"))
    )
    origin_window = Window.partitionBy("characteristic", "from_quintile")
    return transitions.withColumn(
        "share", F.col("n_moves") / F.sum("n_moves").over(origin_window)
    )


def long_short_spreads(returns: DataFrame) -> DataFrame:
    """Compute the top-minus-bottom quintile return per month, characteristic and weighting."""
    is_top = F.col("quintile") == QUINTILES
    is_bottom = F.col("quintile") == 1
    spreads = returns.groupBy(*CROSS_SECTION_KEY).agg(
        *(
            (
                F.max(F.when(is_top, F.col(ret_col)))
                - F.max(F.when(is_bottom, F.col(ret_col)))
            ).alias(weighting)
            for weighting, ret_col in WEIGHTINGS.items()
        )
    )
    unpivoted = to_long(
        spreads, CROSS_SECTION_KEY, list(WEIGHTINGS), "weighting", "spread"
    )
    return unpivoted.filter(F.isnotnull("spread"))


def filter_size_weighted(spreads: DataFrame) -> DataFrame:
    """Keep only the size-weighted spreads."""
    return spreads.filter(F.col("weighting") == "size")


def summarize_spreads(spreads: DataFrame) -> DataFrame:
    """Compute the mean, volatility, worst month and t-statistic of each long-short strategy."""
    n, spread = F.count("*"), F.col("spread")
    stddev = F.when(is_non_constant(spread), F.stddev_samp(spread)).when(n > 1, 0.0)
    return spreads.groupBy("characteristic", "weighting").agg(
        n.alias("n_months"),
        F.avg(spread).alias("mean_spread"),
        stddev.alias("sd_spread"),
        F.min(spread).alias("worst_spread"),
        F.try_divide(F.avg(spread) * F.sqrt(n), stddev).alias("t_stat"),
    )


def bootstrap_intervals(spreads: DataFrame, n_resamples: int = 10_000) -> DataFrame:
    """Bootstrap a 95% confidence interval for each characteristic's mean spread.

    A characteristic has one spread per month, so its history fits in an array. Sample indices are
    hashed from the resample and draw numbers, so reruns and task retries are deterministic.
    """
    histories = (
        spreads.groupBy("characteristic")
        .agg(
            F.count("*").alias("n_months"),
            F.avg("spread").alias("mean_spread"),
            F.sort_array(F.collect_list("spread")).alias("history"),
        )
        .filter(F.col("n_months") >= MIN_BOOTSTRAP_MONTHS)
    )
    # The data is small until exploded, so set the partition count to stop AQE from coalescing it.
    n_partitions = min(
        spreads.sparkSession.sparkContext.defaultParallelism, n_resamples
    )
    draws = (
        histories.withColumn(
            "lane", F.explode(F.sequence(F.lit(1), F.lit(n_partitions)))
        )
        .repartition(n_partitions, "characteristic", "lane")
        .withColumn(
            "resample",
            F.explode(F.sequence("lane", F.lit(n_resamples), F.lit(n_partitions))),
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "n_months")))
    )
    sampled_spread = F.col("history")[
        F.pmod(F.xxhash64("resample", "draw"), "n_months")
    ]
    group_keys = ["characteristic", "n_months", "mean_spread"]
    resample_means = draws.groupBy(*group_keys, "lane", "resample").agg(
        F.avg(sampled_spread).alias("mean")
    )
    interval = F.percentile("mean", [0.025, 0.975])
    return resample_means.groupBy(*group_keys).agg(
        interval[0].alias("ci_low"), interval[1].alias("ci_high")
    )
