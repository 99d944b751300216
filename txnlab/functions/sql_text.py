"""SQL string helpers for building expressions over hundreds of columns.

Building a ``Column`` takes several JVM calls per operator, which adds up to seconds on a wide
table. The equivalent SQL string takes one call.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

_JSON_ESCAPES = {ord(char): rf"\u{ord(char):04x}" for char in "'$"}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, hyphens and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` unchanged, or resolve a string as an exact column name."""
    return col(quoted(column)) if isinstance(column, str) else column


def array_literal(values: Iterable, element_type: str) -> str:
    """Build SQL for a constant array. Any string is safe: quotes and ``${...}`` are escaped."""
    payload = json.dumps(list(values)).translate(_JSON_ESCAPES)
    return f"from_json(r'{payload}', 'array<{element_type}>')"


def is_finite_sql(expression: str) -> str:
    """Build a SQL predicate that is true for finite values.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return f"abs(double({expression})) < double('Infinity')"


def is_infinite_sql(expression: str) -> str:
    """Build a SQL predicate that is true for positive and negative infinity and false for NaN."""
    return f"abs(double({expression})) = double('Infinity')"
