"""Numeric expressions that return null or zero instead of NaN or an error, regardless of ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so they don't propagate into averages."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 when the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_indicator(condition: Column) -> Column:
    """Cast a boolean condition to a 0/1 ``tinyint`` indicator."""
    return condition.cast("tinyint")


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))


def round_for_ranking(value: Column | str, digits: int = 12) -> Column:
    """Round a computed value so that rankings are deterministic.

    Distributed summation order varies between runs. Without rounding, floating-point noise would break ties.
    """
    return F.round(value, digits)


def bin_index(value: Column, edges: Sequence[float], or_equal: bool = False) -> Column:
    """Return the bin index of a non-null value: the number of ascending ``edges`` below it."""

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        in_upper_half = value >= edges[middle] if or_equal else value > edges[middle]
        return F.when(in_upper_half, binary_search(middle + 1, high)).otherwise(
            binary_search(low, middle)
        )

    return binary_search(0, len(edges))
