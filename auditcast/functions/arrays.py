"""Expressions over array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    concat,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from auditcast.functions.values import as_column


def array_literal(values: Sequence[float]) -> Column:
    """Build a large array literal from one SQL expression. ``lit`` would make several JVM calls per element."""
    return expr(f"array({', '.join(f'{value!r}d' for value in values)})")


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array. Elements must be non-null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    return try_divide(array_sum(values), size(values))


def interpolate(
    start: Column | str, end: Column | str, fraction: Column | str
) -> Column:
    """Linearly interpolate each element from ``start`` to ``end`` by ``fraction``."""
    return zip_with(start, end, lambda a, b: a + as_column(fraction) * (b - a))


def align_values_by_name(names: Column | str, entries: Column | str) -> Column:
    """Return the values of an array of ``(name, value)`` structs in name order, with null for missing ``names``."""
    missing_names = array_except(names, as_column(entries)["name"])
    null_value = lit(None).cast("double").alias("value")
    null_entries = transform(
        missing_names, lambda name: struct(name.alias("name"), null_value)
    )
    return sort_array(concat(entries, null_entries))["value"]


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def lagged_differences(values: Column | str, lag: int) -> Column:
    """Return the differences ``values[i] - values[i - lag]``. The result is ``lag`` elements shorter."""
    length = greatest(size(values) - lag, lit(0))
    return zip_with(
        F.slice(values, lag + 1, length),
        F.slice(values, 1, length),
        lambda curr, prev: curr - prev,
    )
