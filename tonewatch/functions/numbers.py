"""Percentage and rounding expressions for reported metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` decimal places using half-even (banker's) rounding."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return `percent` rounded half-even to one decimal place.

    Scaling before dividing keeps ties exact, so floating-point error cannot change how they round.
    """
    return rint(try_divide(numerator * 1000.0, denominator)) / 10.0
