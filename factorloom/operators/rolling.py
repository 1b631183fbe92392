"""Rolling window statistics over the slots of a shared time axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from factorloom.config import Frame

_SPLIT_SCALE = 2.0**20


class Rolling:
    """Builds rolling aggregate expressions for one window frame.

    Rows must be unique per entity and date, so the calendar length bounds each window partition.
    Values must be finite or null, and must be null wherever the slot is null. Nulls are ignored,
    and a row gets a result even if its own value is null.

    Spark recomputes a sliding frame for every row. Counts and sums are instead computed as the
    difference of two running totals, so their cost does not depend on the frame size.
    """

    def __init__(self, partition_keys: Sequence[str], slot: str, frame: Frame) -> None:
        window = Window.partitionBy(*partition_keys).orderBy(slot)
        self._min_obs = frame.min_obs
        self._inside = window.rangeBetween(-frame.reach, -frame.skip)
        self._to_end = window.rangeBetween(Window.unboundedPreceding, -frame.skip)
        self._before = window.rangeBetween(Window.unboundedPreceding, -frame.reach - 1)

    def count(self, value: Column) -> Column:
        """Return the number of non-null values in the frame."""
        count = F.count(value)
        return count.over(self._to_end) - count.over(self._before)

    def mean(self, value: Column) -> Column:
        """Return the rolling mean."""
        coarse, fine, remainder = (
            self._sum(part) for part in _split_by_magnitude(value)
        )
        return self._if_enough(
            value, F.try_divide(coarse + fine + remainder, self.count(value))
        )

    def std(self, value: Column) -> Column:
        """Return the rolling sample standard deviation."""
        return self._if_enough(value, F.stddev_samp(value).over(self._inside))

    def max(self, value: Column) -> Column:
        """Return the rolling maximum of the signed values."""
        return self._if_enough(value, F.max(value).over(self._inside))

    def growth(self, ret: Column) -> Column:
        """Return the rolling product of ``1 + ret``, which is 0 after a total loss."""
        return self._if_enough(ret, F.product(1 + ret).over(self._inside))

    def _sum(self, value: Column) -> Column:
        total = F.sum(value)
        return total.over(self._to_end) - F.coalesce(
            total.over(self._before), F.lit(0.0)
        )

    def _if_enough(self, value: Column, statistic: Column) -> Column:
        return F.when(self.count(value) >= self._min_obs, statistic)


def _split_by_magnitude(value: Column) -> tuple[Column, Column, Column]:
    """Split a value into a multiple of 2**20, a multiple of 2**-20 and a small remainder.

    With a plain running total, one extreme value would cause precision loss in all later rows.
    Sums of the first two parts are exact, and the rounding error of the third is negligible.
    """
    coarse = F.rint(value / _SPLIT_SCALE) * _SPLIT_SCALE
    residual = value - coarse
    fine = F.rint(residual * _SPLIT_SCALE) / _SPLIT_SCALE
    return coarse, fine, residual - fine
