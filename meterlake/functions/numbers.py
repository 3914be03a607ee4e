"""Predicates, clamping and lookups for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    greatest,
    least,
    lit,
    map_from_arrays,
    split,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return whether `value` is neither NaN nor infinite. As a filter, this also drops nulls."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def integer_divide(value: ColumnOrName, divisor: int | timedelta) -> Column:
    """Integer-divide a number or interval by `divisor`, without floating-point error."""
    return call_function("div", value, lit(divisor))


def clamp(value: ColumnOrName, min_value: float, max_value: float) -> Column:
    """Clamp `value` to the given bounds. NaN and null both become `max_value`."""
    return greatest(least(value, lit(float(max_value))), lit(float(min_value)))


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    text = ",".join(map(str, values))
    return (split(lit(text), ",") if text else array()).cast(f"array<{element_type}>")


def map_literal(values: Mapping[int, float]) -> Column:
    """Build a large `map<bigint, double>` literal, avoiding one `lit` call to Spark per value."""
    keys = _array_literal(values, "bigint")
    return map_from_arrays(keys, _array_literal(values.values(), "double"))
