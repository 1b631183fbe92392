"""Floating-point helpers shared by all jobs. Missing values are null; infinity is a valid value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point cancellation errors in sums are well below this threshold.
NOISE_TOLERANCE = 1e-12


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null; Spark would otherwise count, rank and forward-fill it as a value."""
    return F.nanvl(value, F.lit(None))


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, for reported amounts that cannot legitimately be zero."""
    return F.when(value != 0, value)


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null."""
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Replace zero and negative values with null."""
    return F.when(value > 0, value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without raising: nonzero / 0 is infinity with the numerator's sign, 0 / 0 is null.

    Infinity is intentional: a forward fill would replace a null with a stale value.
    """
    by_zero = F.when(denominator == 0, numerator * math.inf)
    return nan_to_null(by_zero.otherwise(F.try_divide(numerator, denominator)))


def snap_to_zero(value: Column, tolerance: float = NOISE_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def round_to_decimals(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, avoiding the decimal string conversion that ``round`` does."""
    scale = 10.0**decimals
    scaled_int = (value * scale + F.signum(value) / 2).cast("bigint")
    return F.when(F.abs(value) < 2**52 / scale, scaled_int / scale).otherwise(value)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to a range. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def dot_product(a: Column, b: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate to a weighted mean over rows where both value and weight are non-null."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def compound_return(ret: Column) -> Column:
    """Aggregate non-null returns to a compounded net return; null if there are none."""
    return F.product(1 + ret) - 1


def is_non_constant(value: Column) -> Column:
    """Check whether a group's values differ, without the rounding error of a variance test."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), pearson)
