"""A date axis shared by all entities, and lags computed along it.

A *slot* is a date on which at least one entity has a value. It counts towards the lag offset even
for entities with no data on that date; a date on which no entity has data is not a slot. Row-based
offsets such as ``lag`` and ``rowsBetween`` would silently skip an entity's missing dates.

An axis has one row per date regardless of panel size: about 7,300 for twenty years. This bound
makes it safe to number in a single task and to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def build_slot_axis(df: DataFrame, day: str, **slots: str) -> DataFrame:
    """Return one row per distinct ``day``, with a slot number column for each keyword argument.

    ``build_slot_axis(df, "day", price_slot="price")`` numbers the days with at least one non-null
    price, starting from 1. On all other days ``price_slot`` is null.
    """
    if not isinstance(df.schema[day].dataType, DateType):
        raise TypeError(
            f"{day} must be a date column, or the axis would have no size bound"
        )
    slot_flags = df.groupBy(day).agg(
        *((F.count(value_col) > 0).alias(s) for s, value_col in slots.items())
    )
    cumulative_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return slot_flags.withColumns(
        {
            slot: F.when(F.col(slot), F.count_if(slot).over(cumulative_window)).cast(
                "int"
            )
            for slot in slots
        }
    )


def with_slots(df: DataFrame, axis: DataFrame, day: str) -> DataFrame:
    """Add the slot numbers of ``axis`` to every row."""
    return df.join(F.broadcast(axis), day, "left")


def slot_lag(
    value_col: str, entity_keys: Sequence[str], slot_col: str, offset: int
) -> Column:
    """Return the entity's value ``offset`` slots earlier, or later for a negative ``offset``.

    The result is null if the entity has no row at that slot; older values are not forward-filled.
    Expects at most one row per entity and slot.
    """
    lag_window = (
        Window.partitionBy(*entity_keys)
        .orderBy(slot_col)
        .rangeBetween(-offset, -offset)
    )
    return F.when(F.col(slot_col).isNotNull(), F.max(value_col).over(lag_window))
