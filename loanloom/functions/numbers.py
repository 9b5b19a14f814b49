"""Numeric expressions that behave the same with ANSI mode on and off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    return try_divide(part * 100.0, whole)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to two decimal places.

    Scaling before dividing preserves exact ties, which floating-point error could break if the
    percentage were computed first and then rounded.
    """
    return rint(try_divide(part * 10000.0, whole)) / 100
