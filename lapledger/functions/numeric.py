"""Rounding and small arithmetic helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def is_number(value: Column) -> Column:
    """Return whether a value is neither null nor NaN. Spark orders NaN above every number."""
    return value.isNotNull() & ~F.isnan(value)


def round_half_even(value: Column, digits: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def percentage(part: Column, total: Column, digits: int) -> Column:
    """Return ``100 * part / total`` rounded half to even. Dividing only once preserves exact ties."""
    scale = 10.0**digits
    return F.rint(F.try_divide(part * (100 * scale), total)) / scale


def round_float_noise(value: Column, digits: int = 9) -> Column:
    """Round off floating-point error caused by summation order, so that equal totals compare equal."""
    return F.round(value, digits)
