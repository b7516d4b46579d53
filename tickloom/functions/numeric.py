"""Numeric column expressions with explicit handling of null, NaN and zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coins trade on every day of the year.
DAYS_PER_YEAR = 365

# Computed values that agree to this many decimals count as tied when they are ranked.
TIE_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. NaN also returns false, because Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column | str = "price_usd") -> Column:
    """Check that a price is finite and positive, using two comparisons that can be pushed down to the Parquet scan."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: Column | str) -> Column:
    return F.when(as_column(value) > 0, as_column(value))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null when ``old`` is null or zero."""
    return F.try_divide(new, old) - 1


def log_change(new: Column | str, old: Column | str) -> Column:
    """Return the natural log of ``new / old``, or null where it is undefined."""
    return F.log(F.try_divide(new, old))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, divisor)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def annualize_volatility(daily_stddev: Column, periods: int = DAYS_PER_YEAR) -> Column:
    return daily_stddev * math.sqrt(periods)


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key rounded to ``TIE_DECIMALS`` places, so floating-point noise does not affect ordering."""
    return F.rint(as_column(value) * 10**TIE_DECIMALS)


def array_median(values: Column | str) -> Column:
    """Return the exact median of the non-null elements of a short array."""
    sorted_values = F.sort_array(F.array_compact(values))
    size = F.array_size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))
