"""Numeric column expressions for percentages, rounding and means."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions import ColumnOrName, as_column


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is 0."""
    return F.try_divide(as_column(value) - as_column(base), base) * 100


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale by 100 and round to the nearest integer, with ties to even."""
    return F.rint(as_column(value) * 100)


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round to two decimal places in binary floating point, so 0.125 gives 0.12 and 1.015 gives 1.01.

    ``round`` and ``bround`` use the decimal representation and can differ. Adding 0.0 normalizes negative zero.
    """
    return to_hundredths(value) / 100 + 0.0


def rounded_return(start_price: ColumnOrName, end_price: ColumnOrName) -> Column:
    """Compute the percent return from ``start_price`` to ``end_price``, rounded to two decimal places."""
    return round_to_hundredths(percent_change(end_price, start_price))


def exact_mean(rounded_col: ColumnOrName) -> Column:
    """Return the aggregate mean of non-null values already rounded to two decimal places.

    Values are summed as whole hundredths, which makes the result independent of row order and partitioning.
    """
    return F.try_divide(F.sum(to_hundredths(rounded_col)), 100 * F.count(rounded_col))


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_non_negative(value: ColumnOrName) -> Column:
    """Return false for null and negative values, and true otherwise."""
    return F.coalesce(as_column(value) >= 0, F.lit(False))
