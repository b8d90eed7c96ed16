"""Bivariate aggregates that return null for constant input, instead of numeric noise or an error.

The variance of a constant such as 1.8 is not always exactly zero once partial aggregates from
several partitions are merged, so constant input is detected by comparing its min and max.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    isnotnull,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)


def _null_if_unpaired(column: str, other_column: str) -> Column:
    return when(isnotnull(other_column), col(column))


def _has_variance(column: Column) -> Column:
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either input is constant."""
    xs = _null_if_unpaired(x, y)
    ys = _null_if_unpaired(y, x)
    coefficient = try_divide(covar_pop(xs, ys), stddev_pop(xs) * stddev_pop(ys))
    return when(_has_variance(xs) & _has_variance(ys), coefficient)


def least_squares(x: str, y: str) -> tuple[Column, Column]:
    """Return the regression slope and intercept of ``y`` on ``x``; null if ``x`` is constant."""
    x_has_variance = _has_variance(_null_if_unpaired(x, y))
    return when(x_has_variance, regr_slope(y, x)), when(
        x_has_variance, regr_intercept(y, x)
    )
