"""Numeric expressions that safely handle NaN, infinities and empty groups."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 16


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(col_name), F.col(col_name))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def or_zero(count: Column | str) -> Column:
    """Coalesce a null count to 0."""
    return F.coalesce(count, F.lit(0))


def array_total(counts: Column | str) -> Column:
    """Sum an array of counts, returning 0 if the array is empty or null."""
    return or_zero(
        F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)
    )


def sample_stddev(col_name: str) -> Column:
    """Compute a group's sample standard deviation, returning exactly 0 if all values are equal.

    Merging partial aggregates across tasks leaves a floating-point error of about 1e-16 on a constant series, which is
    enough to flip a strict comparison against the standard deviation.
    """
    is_constant = (
        (F.count(col_name) > 1)
        & (F.min(col_name) == F.max(col_name))
        & is_finite(F.max(col_name))
    )
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(col_name))


def magnitude_band(col_name: str) -> Column:
    """Return the logarithmic bucket index of a finite value. The mapping is monotonically non-decreasing.

    32-bit floats span about nine thousand buckets, each with fewer than a million distinct values.
    """
    unsigned_bucket = F.floor((F.log2(F.abs(col_name)) + 1075) * BANDS_PER_DOUBLING)
    return or_zero(
        F.when(is_finite(col_name), F.signum(col_name).cast("bigint") * unsigned_bucket)
    )
