"""Numeric expressions: rounding, cosine similarity and weighted means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

# From this magnitude up, adjacent doubles are over 0.1 apart, so rounding to a tenth is a no-op.
_MAX_ROUNDABLE_MAGNITUDE = 2.0**49


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < float("inf")


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def clamp_rating(rating: Column | str) -> Column:
    """Clamp a rating to between 0.5 and 5 stars so that outliers cannot distort a model."""
    return clamp(rating, 0.5, 5.0)


def nearest_tenth(value: Column) -> Column:
    """Round the exact binary value of a double to one decimal place, ties to even.

    For example, 4.25 gives 4.2, 4.35 gives 4.3 and 4.45 gives 4.5. Spark's ``round`` and ``bround``
    use the double's shortest decimal representation instead, so neither matches all three. Rounded
    means are leaderboard tie-breakers, so the difference affects which users are listed.

    Multiplying by ten is done as a sum of two exact products, which lets us recover the rounding
    error of the addition. The error matters only when the sum is exactly halfway between integers.
    """
    scaled = value * 8 + value * 2
    error = value * 2 - (scaled - value * 8)
    is_halfway = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(when(is_halfway, scaled + signum(error) / 2).otherwise(scaled))
    return when(F.abs(value) < _MAX_ROUNDABLE_MAGNITUDE, rounded / 10).otherwise(value)


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Compute the mean rounded to one decimal place, as shown on leaderboards."""
    return nearest_tenth(col(sum_col) / col(count_col))


def cosine_similarity(
    dot: Column, squared_norm_a: Column, squared_norm_b: Column
) -> Column:
    """Compute cosine similarity from a dot product and squared norms; null if either norm is 0."""
    return try_divide(dot, sqrt(squared_norm_a * squared_norm_b))


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate a column to its weighted mean, or null if the weights sum to zero."""
    return try_divide(F.sum(col(value) * col(weight)), F.sum(weight))


def rounded_desc(score: Column | str, decimals: int = 6) -> Column:
    """Return a descending sort expression on the rounded score.

    The low-order bits of a floating-point sum depend on summation order. Comparing rounded
    values lets equal scores tie, so that rankings do not depend on partitioning.
    """
    return F.round(score, decimals).desc()
