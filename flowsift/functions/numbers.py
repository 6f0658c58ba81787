"""Exact arithmetic on counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KB = 1024
MB = KB**2
GB = KB**3


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def rounded_ratio(numerator: Column, denominator: Column | int, scale: int) -> Column:
    """Return the ratio of two integers as a double, rounded half up; null if the denominator is 0.

    Uses decimal division because floating-point error can round ties in the wrong direction.
    """
    decimal_type = "decimal(20,0)"
    quotient = F.try_divide(
        numerator.cast(decimal_type), F.lit(denominator).cast(decimal_type)
    )
    return F.round(quotient, scale).cast("double")


def megabytes(byte_count: Column, scale: int = 2) -> Column:
    """Convert bytes to binary megabytes (MiB)."""
    return rounded_ratio(byte_count, MB, scale)


def gigabytes(byte_count: Column, scale: int = 2) -> Column:
    """Convert bytes to binary gigabytes (GiB)."""
    return rounded_ratio(byte_count, GB, scale)


def fixed_point(col_name: str, scale: int) -> Column:
    """Format a number with exactly `scale` decimal places and no exponent or grouping separators."""
    return F.col(col_name).cast(f"decimal(30,{scale})").cast("string")


def positive_sum(counter_col: str) -> Column:
    """Sum the positive values in a group, returning 0 if none are positive."""
    return F.sum(F.greatest(counter_col, F.lit(0)))
