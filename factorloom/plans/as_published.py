"""Point-in-time reports for corrected mode, using only data public on each announcement date.

An annual report can be published after the next quarterly report. Using it for imputation or lags
would introduce look-ahead bias, so every report gets its own *snapshot* of the stock's earlier rows
and is imputed within that snapshot.

A snapshot does not need the full history. A row with all required amounts makes earlier rows
irrelevant, so the snapshot starts at the last such published row before the longest lag. This
limits nearly every snapshot to six periods and gives exact results for all reports.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.groups import GroupStrategy, WholeGroups
from factorloom.plans.announcements import drop_superseded
from factorloom.plans.reports import (
    LAGS,
    collapse_variants,
    build_period_axis,
    with_lags,
)
from factorloom.plans.statements import NULL_IF_ZERO, REQUIRED, impute
from factorloom.sources.schemas import REPORT_KEY, STOCK_KEY

_SNAPSHOT_KEY = ["stock_id", "viewer"]
_MAX_LAG = max(n for _, n in LAGS.values())


def reports_as_published(variants: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Return the amounts and lags of every report that was its stock's latest at publication.

    Lags use the same period axis as in default mode. ``variants`` is read three times.
    """
    axis = build_period_axis(impute(variants, strategy))
    dated_variants = variants.filter(F.isnotnull("announce_date"))
    snapshots = impute(
        _expand_to_snapshots(dated_variants, strategy), strategy, _SNAPSHOT_KEY
    )
    lagged = with_lags(collapse_variants(snapshots, _SNAPSHOT_KEY), axis, _SNAPSHOT_KEY)
    as_of_reports = lagged.filter(F.col("period_end") == F.col("viewer")).drop("viewer")
    return drop_superseded(as_of_reports, "announce_date")


def _expand_to_snapshots(
    dated_variants: DataFrame, strategy: GroupStrategy
) -> DataFrame:
    """Replicate each row for every snapshot (``viewer``) that includes it.

    If each stock's history fits in one task, repartition by stock before exploding, so that the
    copies are not shuffled.
    """
    snapshot_ids = (
        _build_snapshot_periods(dated_variants)
        .groupBy(*REPORT_KEY)
        .agg(F.collect_list("viewer").alias("viewer"))
    )
    joined = dated_variants.join(snapshot_ids, REPORT_KEY)
    if isinstance(strategy, WholeGroups):
        joined = joined.repartition(*STOCK_KEY)
    return joined.withColumn("viewer", F.explode("viewer"))


def _build_snapshot_periods(dated_variants: DataFrame) -> DataFrame:
    """Return the periods that each report needs and that were public on its announcement date.

    ``viewer`` identifies the snapshot by the report's own ``period_end``.
    """
    presence_checks = [
        F.col(c) != 0 if c in NULL_IF_ZERO else F.isnotnull(c) for c in REQUIRED
    ]
    periods = dated_variants.groupBy(*REPORT_KEY, "announce_date").agg(
        F.bool_or(reduce(and_, presence_checks)).alias("complete")
    )
    period_window = Window.partitionBy(*STOCK_KEY).orderBy("period_end")
    numbered = periods.withColumn("period_no", F.row_number().over(period_window))

    candidate = F.when(F.col("complete"), F.struct("period_no", "announce_date"))
    before_lags = period_window.rowsBetween(Window.unboundedPreceding, -_MAX_LAG - 1)
    anchored = numbered.withColumn(
        "anchor", F.last(candidate, ignorenulls=True).over(before_lags)
    )
    anchor_is_public = F.col("anchor.announce_date") <= F.col("announce_date")
    start_period_no = F.when(anchor_is_public, F.col("anchor.period_no")).otherwise(1)
    required_periods = anchored.select(
        *STOCK_KEY,
        F.col("period_end").alias("viewer"),
        F.col("announce_date").alias("viewed_on"),
        F.explode(F.sequence(start_period_no, "period_no")).alias("period_no"),
    )
    return (
        required_periods.join(numbered, [*STOCK_KEY, "period_no"])
        .filter(F.col("announce_date") <= F.col("viewed_on"))
        .select(*REPORT_KEY, "viewer")
    )
