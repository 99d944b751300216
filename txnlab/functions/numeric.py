"""Arithmetic that safely handles missing and non-finite values, and transaction time conversions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    lit,
    log1p,
    nanvl,
    pmod,
    size,
    try_divide,
    when,
)

from txnlab.functions.sql_text import as_column

SECONDS_PER_DAY = 86_400


def is_finite(column: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(as_column(column).cast("double")) < math.inf


def finite_or_null(column: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(column), as_column(column))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(as_column(numerator), as_column(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is zero."""
    return safe_divide(numerator, denominator) * 100


def safe_log1p(column: Column | str) -> Column:
    """Return ``ln(1 + x)``, or null where it is undefined (``x <= -1``)."""
    return log1p(as_column(column))


def row_mean(columns: Sequence[Column | str]) -> Column:
    """Return the row-wise mean, ignoring null and NaN, or null if all values are missing."""
    values = [nanvl(as_column(column).cast("double"), lit(None)) for column in columns]
    non_null = array_compact(array(*values))
    return safe_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )


def seconds_to_days(seconds: Column | str) -> Column:
    """Convert an offset in seconds to fractional days."""
    return as_column(seconds) / SECONDS_PER_DAY


def period_index(seconds: Column | str, days: int = 1) -> Column:
    """Return the index of an offset's ``days``-long period; negative before the origin."""
    offset = as_column(seconds)
    period_seconds = lit(days * SECONDS_PER_DAY)
    return call_function("div", offset - pmod(offset, period_seconds), period_seconds)
