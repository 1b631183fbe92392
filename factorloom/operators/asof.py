"""As-of joins, implemented as equi-joins to avoid nested loop joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.dates import month_index
from factorloom.operators.groups import forward_fill


def with_next_day(
    df: DataFrame, calendar: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the earliest date in ``calendar`` strictly after ``date_col``.

    ``calendar`` is a single column of distinct dates. The result is null for a null date or if no
    later date exists. The broadcast lookup has one row per day in the range ``calendar`` spans.
    """
    day = F.col(output_col)
    previous_day = F.coalesce(F.lag(day).over(Window.orderBy(day)), day - 1)
    intervals = calendar.toDF(output_col).withColumn("_from", previous_day)
    lookup = intervals.select(
        F.explode(F.sequence("_from", day - 1)).alias("_eve"), day
    )
    min_lookup_date = calendar.toDF(output_col).select(F.min(day) - 1).scalar()
    join_key = F.when(
        F.col(date_col).isNotNull(), F.greatest(F.col(date_col), min_lookup_date)
    )
    return (
        df.withColumn("_eve", join_key)
        .join(F.broadcast(lookup), "_eve", "left")
        .drop("_eve")
    )


def build_monthly_intervals(
    events: DataFrame,
    entity_keys: Sequence[str],
    date_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build validity intervals for ``join_intervals`` from ``start_date`` through ``end_date``.

    Each event is valid until the entity's next event, and is exploded into one row per month that
    its interval overlaps. Events must be unique per entity and date.
    """
    value_cols = [
        name for name in events.columns if name not in (*entity_keys, date_col)
    ]
    next_event_date = F.lead(date_col).over(
        Window.partitionBy(*entity_keys).orderBy(date_col)
    )
    intervals = forward_fill(events, entity_keys, [date_col], value_cols).withColumns(
        {
            "_from": F.greatest(date_col, F.lit(start_date)),
            "_to": F.least(next_event_date - 1, F.lit(end_date)),
        }
    )
    months = F.sequence(month_index("_from"), month_index("_to"))
    return intervals.filter(F.col("_from") <= F.col("_to")).withColumn(
        "_month", F.explode(months)
    )


def prune_intervals(df: DataFrame, intervals: DataFrame, date_col: str) -> DataFrame:
    """Filter ``intervals`` to the months in ``df`` to reduce the shuffle for small batches."""
    months = [
        month for (month,) in df.select(month_index(date_col)).distinct().collect()
    ]
    return intervals.filter(F.col("_month").isin(months))


def join_intervals(
    df: DataFrame, intervals: DataFrame, entity_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest non-null value of every event column as of ``date_col``.

    No window function runs over ``df``, so it may contain duplicates. Including the month in the
    join key spreads a skewed entity over many tasks and limits each row to a few candidate intervals.
    """
    renamed = intervals.withColumnsRenamed({key: f"_{key}" for key in entity_keys})
    join_conditions = [
        *(F.col(key) == F.col(f"_{key}") for key in entity_keys),
        month_index(date_col) == F.col("_month"),
        F.col(date_col).between(F.col("_from"), F.col("_to")),
    ]
    temp_cols = ["_from", "_to", "_month", *(f"_{key}" for key in entity_keys)]
    return df.join(renamed, join_conditions, "left").drop(*temp_cols)
