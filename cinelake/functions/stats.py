"""Exact aggregate helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings are summed as integers in millionths, so sums and averages are exact
# whatever the number of rows and the order partial sums are combined in.
_MICRO = 1_000_000


def micro_sum(rating: Column) -> Column:
    """Aggregate: exact sum in millionths of the ratings that such a sum can hold (decimal, no overflow)."""
    micro = (rating.try_cast("decimal(20,6)") * F.lit(_MICRO)).cast("decimal(38,0)")
    return F.sum(micro)


def rest_sum(rating: Column) -> Column:
    """Aggregate: plain sum of the ratings ``micro_sum`` leaves out: NaN, infinite and huge ones; null if there is none."""
    return F.sum(F.when(rating.try_cast("decimal(20,6)").isNull(), rating))


def mean(total_micro: Column, rest: Column, count: Column, digits: int = 3) -> Column:
    """Rounded mean of ``count`` ratings from both sums: exact and half up without a rest."""
    plain = (rest + F.coalesce(total_micro.cast("double"), F.lit(0.0)) / F.lit(float(_MICRO))) / count
    return F.when(rest.isNotNull(), F.round(plain, digits)).otherwise(half_up(total_micro, count, digits))


def half_up(total_micro: Column, count: Column, digits: int = 3) -> Column:
    """Mean of ``count`` values summing to ``total_micro`` millionths, rounded half up.

    Ties round away from zero. The quotient is an exact integer division of
    decimals, so a mean of exactly x.xxx5 always rounds up.
    """
    scale = 10**digits
    n = count.cast("decimal(38,0)")
    num = F.abs(total_micro) * F.lit(2 * scale) + n * F.lit(_MICRO)
    den = n * F.lit(2 * _MICRO)
    quotient = F.call_function("div", num, den)
    rounded = F.signum(total_micro) * quotient.cast("double") / F.lit(float(scale))
    return F.when(count > 0, rounded + F.lit(0.0))


def avg_half_up(rating: Column, digits: int = 3) -> Column:
    """Aggregate: mean rating rounded half up to ``digits`` decimals; NaN if any rating is NaN."""
    return mean(micro_sum(rating), rest_sum(rating), F.count(rating), digits)
