"""Cleaning and rounding of doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

from airshed.functions.logic import as_column, reusable


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


@reusable
def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_valid_concentration(value: Column | str) -> Column:
    """Check that a concentration is finite and non-negative."""
    value = as_column(value)
    return (value >= 0) & (value < math.inf)


def format_fixed_point(value: Column | str, decimals: int = 0) -> Column:
    """Format a value as a fixed-point string with half-even rounding and no digit grouping."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", as_column(value), lit(pattern))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round the exact binary value of a double, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so values very close
    to a midpoint can round differently. Scaling and applying ``rint`` is correct unless the scaled
    value is exactly a midpoint, so only those rows use the slower exact formatting.
    """
    value = as_column(value)
    scaled = value * 10.0**decimals
    nearest = rint(scaled)
    exact = format_fixed_point(value, decimals).cast("double")
    return when(F.abs(scaled - nearest) == 0.5, exact).otherwise(
        nearest / 10.0**decimals
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
