"""Numeric predicates and ratios that handle zero, NaN and infinity safely."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252
TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN.

    Spark orders NaN above infinity, so a single comparison covers both.
    """
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Return whether the value is finite and positive."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def relative_change(value: Column, base: Column) -> Column:
    """Return the fractional change from ``base``, or null if ``base`` is zero."""
    return F.try_divide(value - base, base)


def annualize_volatility(daily_volatility: Column) -> Column:
    """Scale a standard deviation of daily returns to a trading year."""
    return daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR)


def differs(value: Column, base: Column) -> Column:
    """Return whether two values differ beyond floating-point tolerance. The result is never null.

    Values in different categories (null, finite, non-finite) always differ. Two finite values
    differ if their absolute difference exceeds ``TOLERANCE * max(1, abs(base))``.
    """
    value = value.cast("double")
    base = base.cast("double")
    exceeds_tolerance = F.abs(value - base) > TOLERANCE * F.greatest(
        F.lit(1.0), F.abs(base)
    )
    same_category = is_finite(value).eqNullSafe(is_finite(base))
    return F.when(is_finite(value) & is_finite(base), exceeds_tolerance).otherwise(
        ~same_category
    )
