"""Audit how reports are filtered, imputed and forward-filled when building the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import month_start
from factorloom.functions.numeric import finite_or_null
from factorloom.operators.groups import forward_fill
from factorloom.operators.reshape import join_all, to_long
from factorloom.plans.calendar import with_effective_date
from factorloom.plans.flow import PanelFlow
from factorloom.plans.reports import FORWARD_FILL_COLUMNS
from factorloom.sources.schemas import (
    AMOUNT_COLUMNS,
    REPORT_KEY,
    STOCK_KEY,
    STOCK_DAY_KEY,
)

STALE_AFTER_DAYS = 365
# Tolerance for treating two values as equal, relative to the larger magnitude.
EQUALITY_TOLERANCE = 1e-6


def classify_report_outcomes(flow: PanelFlow) -> DataFrame:
    """Label each announced report with the first default-mode rule excluding it, or 'visible'."""
    config = flow.config
    traded = flow.stock_days.select(*STOCK_DAY_KEY, F.lit(True).alias("traded"))
    effective = (
        flow.effective_reports.withColumnRenamed("effective_date", "trade_date")
        .join(traded, STOCK_DAY_KEY, "left")
        .select(*REPORT_KEY, "trade_date", "traded")
    )
    stages = [
        with_effective_date(flow.announced, flow.calendar, "announce_date"),
        flow.periods.select(*REPORT_KEY, "out_of_order", "counts"),
        effective,
    ]
    exclusion_rules = {
        "out_of_sample": ~F.col("period_end").between(
            config.first_period, config.last_period
        ),
        "missing_amounts": F.isnull("counts"),
        "out_of_order": F.col("out_of_order"),
        "same_announce_date": ~F.col("counts"),
        "warm_up": F.year("period_end") < config.first_report_year,
        "no_effective_date": F.isnull("effective_date"),
        "same_effective_date": F.isnull("trade_date"),
        "year_mismatch": F.year("effective_date") != F.year("period_end"),
        "no_trade": F.isnull("traded"),
    }
    outcome = F.coalesce(
        *(F.when(rule, name) for name, rule in exclusion_rules.items()),
        F.lit("visible"),
    )
    return join_all(stages, REPORT_KEY, "left").select(
        *REPORT_KEY, outcome.alias("fate")
    )


def _unpivot_before_after(
    df: DataFrame, id_cols: list[str], measures: list[str]
) -> DataFrame:
    """Unpivot to one row per measure, pairing each column with its field in struct ``before``."""
    pairs = {
        name: F.struct(
            F.col(f"before.{name}").alias("before"), F.col(name).alias("after")
        )
        for name in measures
    }
    unpivoted = to_long(df.withColumns(pairs), id_cols, measures, "measure", "pair")
    return unpivoted.select(*id_cols, "measure", "pair.*")


def count_imputations(assembled: DataFrame, imputed: DataFrame) -> DataFrame:
    """Count dropped, missing, reported and imputed values per fiscal year and amount column."""
    join_key = [*REPORT_KEY, "variant"]
    reported = assembled.select(*join_key, F.struct(*AMOUNT_COLUMNS).alias("before"))
    joined = reported.join(
        imputed.select(*join_key, *AMOUNT_COLUMNS, F.lit(True).alias("kept")),
        join_key,
        "left",
    )
    unpivoted = _unpivot_before_after(
        joined.withColumn("year", F.year("period_end")),
        ["year", "kept"],
        AMOUNT_COLUMNS,
    )
    before, after = F.col("before"), F.col("after")
    return unpivoted.groupBy("year", "measure").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("kept")).alias("n_dropped"),
        F.count_if(F.col("kept") & after.isNull()).alias("n_missing"),
        F.count_if(before == after).alias("n_reported"),
        F.count_if(after.isNotNull() & ~before.eqNullSafe(after)).alias("n_imputed"),
    )


def count_value_changes(comparison: DataFrame) -> DataFrame:
    """Count stock-days with added, removed, changed or unchanged values per year and measure.

    ``comparison`` holds the new values as columns and the old ones in the struct ``before``.
    """
    stock_days = comparison.withColumn("year", F.year("trade_date"))
    before, after = F.col("before"), F.col("after")
    is_close = finite_or_null(F.abs(before - after)) <= EQUALITY_TOLERANCE * F.greatest(
        F.abs(before), F.abs(after)
    )
    counts = (
        _unpivot_before_after(stock_days, ["year"], FORWARD_FILL_COLUMNS)
        .groupBy("year", "measure")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(before.isNull() & after.isNotNull()).alias("n_gained"),
            F.count_if(before.isNotNull() & after.isNull()).alias("n_lost"),
            F.count_if((before != after) & ~F.coalesce(is_close, F.lit(False))).alias(
                "n_changed"
            ),
        )
    )
    n_different = F.col("n_gained") + F.col("n_lost") + F.col("n_changed")
    return counts.withColumn("n_same", F.col("n_days") - n_different)


def summarize_staleness(report_values: DataFrame) -> DataFrame:
    """Summarize days since period end by month for forward-filled values, which never expire."""
    stock_days = forward_fill(report_values, STOCK_KEY, ["trade_date"], ["period_end"])
    age = F.datediff("trade_date", "period_end")
    return stock_days.groupBy(month_start("trade_date").alias("month_start")).agg(
        F.count("*").alias("n_days"),
        F.count_if(age.isNull()).alias("n_without"),
        F.count_if(age > STALE_AFTER_DAYS).alias("n_stale"),
        F.avg(age).alias("mean_age"),
        F.max(age).alias("max_age"),
    )
