"""Parsing of user-entered numbers, and arithmetic with exact rounding that handles nulls and division by zero."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(28,12)"

_NUMBER_PATTERN = r"^ *[+-]?[0-9]{1,15}(\.[0-9]+)? *\z"


def as_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a plain decimal number. Return null for anything else, such as `1,200`, `NaN` or `1e3`."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def as_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, returning null on invalid input or overflow."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide an integer or decimal by a non-negative integer, rounding half away from zero. A zero divisor gives null.

    Uses decimal arithmetic: in floating point, 2300 / 160 can evaluate to just under 14.375 and round down.
    """
    denominator = F.nullif(divisor, F.lit(0)).cast("decimal(30,0)")
    scaled = dividend * F.lit(2 * 10**places).cast(f"decimal({places + 1},0)")
    shifted = scaled + F.when(dividend < 0, -denominator).otherwise(denominator)
    step = denominator * 2
    quotient = (shifted - shifted % step) / step
    return quotient.cast("double") / 10**places


def percent(part: Column, whole: Column) -> Column:
    """Return `100 * part / whole` rounded to two decimal places, or null if `whole` is zero or null."""
    return rounded_ratio(part * 100, whole, 2)


def rounded_mean(value: Column, places: int) -> Column:
    """Aggregate to a rounded mean that is exact for values with up to 12 decimal places, regardless of row order."""
    return rounded_ratio(F.sum(value.cast(EXACT_DECIMAL_TYPE)), F.count(value), places)


def safe_add(*values: Column | str) -> Column:
    """Add the values, treating nulls as zero."""
    return reduce(operator.add, (F.zeroifnull(value) for value in values))


def safe_subtract(*values: Column | str) -> Column:
    """Subtract the remaining values from the first, treating nulls as zero."""
    return reduce(operator.sub, (F.zeroifnull(value) for value in values))


def total(value: Column | str) -> Column:
    """Aggregate to a sum, returning zero for empty or all-null input."""
    return F.zeroifnull(F.sum(value))
