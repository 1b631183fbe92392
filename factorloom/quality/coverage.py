"""Coverage and distribution statistics for the trade archive and the final panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import finite_or_null
from factorloom.operators.quantiles import exact_medians, sketch_percentiles
from factorloom.operators.reshape import to_long
from factorloom.plans.daily import CHARACTERISTICS
from factorloom.sources.schemas import STOCK_DAY_KEY
from factorloom.sources.scratch import materialize

BREAKPOINTS = {"p01": 0.01, "p30": 0.3, "p50": 0.5, "p70": 0.7, "p99": 0.99}
# This sketch size keeps the percentile rank error below 0.04 percent.
_BREAKPOINT_SKETCH_SIZE = 8_192
# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14


def profile_characteristics(panel: DataFrame, max_group_rows: int) -> DataFrame:
    """Count null and infinite values and summarize finite values, per year and characteristic."""
    characteristics = materialize(panel.select("year", *CHARACTERISTICS))
    value = F.col("value")
    finite_value = finite_or_null(value)
    stats = (
        to_long(characteristics, ["year"], CHARACTERISTICS, "characteristic", "value")
        .groupBy("year", "characteristic")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            (F.count(value) - F.count(finite_value)).alias("n_infinite"),
            F.count(finite_value).alias("n_finite"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_samp(finite_value).alias("sd_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    medians = exact_medians(
        _nullify_non_finite(characteristics),
        ["year"],
        CHARACTERISTICS,
        "characteristic",
        max_group_rows,
    )
    is_constant = (F.col("n_finite") > 1) & (F.col("min_value") == F.col("max_value"))
    return stats.join(medians, ["year", "characteristic"], "left").select(
        "year",
        "characteristic",
        "n_null",
        "n_infinite",
        "n_finite",
        "mean_value",
        F.when(is_constant, 0.0).otherwise(F.col("sd_value")).alias("sd_value"),
        "min_value",
        F.col("median").alias("median_value"),
        "max_value",
    )


def estimate_breakpoints(panel: DataFrame) -> DataFrame:
    """Estimate winsorization and sort breakpoints per year and characteristic in a single pass."""
    probabilities = list(BREAKPOINTS.values())
    summary_aggs = [
        F.struct(
            F.count(name).alias("n_values"),
            sketch_percentiles(name, probabilities, _BREAKPOINT_SKETCH_SIZE).alias(
                "estimates"
            ),
        ).alias(name)
        for name in CHARACTERISTICS
    ]
    yearly_summaries = _nullify_non_finite(panel).groupBy("year").agg(*summary_aggs)
    estimates = [
        F.col("summary.estimates")[i].alias(name) for i, name in enumerate(BREAKPOINTS)
    ]
    return (
        to_long(
            yearly_summaries, ["year"], CHARACTERISTICS, "characteristic", "summary"
        )
        .select("year", "characteristic", "summary.n_values", *estimates)
        .filter(F.col("n_values") > 0)
    )


def _nullify_non_finite(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {name: finite_or_null(F.col(name)) for name in CHARACTERISTICS}
    )


def estimate_trade_coverage(trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stocks and stock-days by month, by year and overall.

    The archive is scanned once into monthly HLL sketches, which are merged for the other rollups.
    """
    monthly_sketches = trades.groupBy(
        F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("stock_id", _HLL_PRECISION).alias("stocks"),
        F.hll_sketch_agg(F.xxhash64(*STOCK_DAY_KEY), _HLL_PRECISION).alias(
            "stock_days"
        ),
    )
    spans = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("span", F.explode(spans))
        .groupBy("span")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count("stocks").alias("est_stocks"),
            _estimate_distinct_count("stock_days").alias("est_stock_days"),
        )
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    merged = F.hll_union_agg(sketch_col)
    # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
