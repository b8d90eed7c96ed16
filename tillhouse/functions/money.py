"""Exact money arithmetic.

Amounts are summed as integer cents in a ``bigint``. This is as exact as a decimal sum, has a wider
range than the ``decimal(18,2)`` used in reports, and aggregates about twice as fast, since a wide
decimal buffer is decoded and re-encoded for every row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    expr,
    lit,
    nullif,
    rint,
    signum,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _cents_to_decimal(cents: Column | str) -> Column:
    return _to_column(cents).cast("decimal(19,0)") * expr("0.01BD")


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def sale_amount_to_cents(amount: Column | str) -> Column:
    """A single sale's ``decimal(14,2)`` amount as whole cents, for passes over all facts.

    The result equals that of :func:`to_cents`: with 14 digits, a double is off by under 0.03
    cents, which the rounding removes. It spares a decimal multiplication for every row.
    """
    return rint(_to_column(amount).cast("double") * 100).cast("bigint")


def to_money(cents: Column | str) -> Column:
    """Convert integer cents to the decimal type used in reports."""
    return _cents_to_decimal(cents).cast(MONEY_TYPE)


def mean_money(cents: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` amounts that sum to ``cents``, or null if ``count`` is zero.

    Like a SQL average of decimals, the mean is rounded half away from zero to six places. The
    result is then rounded half even to cents.
    """
    return bround(F.round(try_divide(_cents_to_decimal(cents), count), 6), 2).cast(
        MONEY_TYPE
    )


def growth_pct(cents: Column | str, previous_cents: Column | str) -> Column:
    """Return the percent change, rounded half even to two places; null for a null or zero base.

    Decimal division rounds its quotient and could turn a near tie into a tie, so the last
    digit is rounded using the exact remainder.
    """
    base = nullif(_to_column(previous_cents), lit(0)).cast("decimal(19,0)")
    scaled_change = (_to_column(cents) - base) * 10_000
    remainder = scaled_change % base
    basis_points = (scaled_change - remainder) / base
    midpoint_diff = F.abs(remainder) * 2 - F.abs(base)
    round_away_from_zero = (midpoint_diff > 0) | (
        (midpoint_diff == 0) & (basis_points % 2 != 0)
    )
    adjustment = when(
        round_away_from_zero, (signum(scaled_change) * signum(base)).cast("int")
    ).otherwise(0)
    return ((basis_points + adjustment) / 100).cast("double")
