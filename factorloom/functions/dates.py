"""Date and timestamp column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statutory filing deadlines, keyed by period-end month: (year offset, month, day).
FILING_DEADLINES = {
    3: (0, 4, 30),
    6: (0, 8, 31),
    9: (0, 10, 31),
    12: (1, 4, 30),
}


def filing_deadline(period_end: Column) -> Column:
    """Return a period's statutory filing deadline; null unless it ends in a quarter-end month."""
    year = F.year(period_end)
    month = F.month(period_end)
    return F.coalesce(
        *(
            F.when(
                month == end_month,
                F.make_date(year + offset, F.lit(due_month), F.lit(due_day)),
            )
            for end_month, (offset, due_month, due_day) in FILING_DEADLINES.items()
        )
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def hour_start(moment: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in
    a daylight saving time gap.
    """
    day = F.to_date(moment)
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.hour(moment), zero, zero
    )


def from_nanoseconds(epoch_nanos: Column) -> Column:
    """Convert nanoseconds since the Unix epoch to a ``timestamp_ntz``.

    Values within one day of the epoch return null, as they are unlikely to be nanosecond times.
    """
    microseconds = F.call_function("div", epoch_nanos, F.lit(1_000))
    timestamp = F.timestamp_add(
        "MICROSECOND", microseconds, F.lit("1970").cast("timestamp_ntz")
    )
    return F.when(F.abs(microseconds) >= 86_400 * 10**6, timestamp)
