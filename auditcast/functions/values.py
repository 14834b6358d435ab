"""Expressions for measures, keys and inspection labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    exp,
    pmod,
    try_divide,
    unix_micros,
    when,
)

# Inspection labels: confirmed valid, confirmed fraudulent, and not inspected.
OK, FRAUD, UNINSPECTED = "ok", "fraud", "unkn"

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return a predicate that filters out null, NaN and infinity. Spark orders NaN above infinity."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    return when(is_finite(value), as_column(value))


def is_missing(value: Column | str) -> Column:
    """Return whether the value is null, NaN or infinite. The result is never null."""
    return finite_or_null(value).isNull()


def truncate_to_integer(value: Column | str) -> Column:
    """Truncate toward zero to a bigint, returning null for non-finite or out-of-range values."""
    return finite_or_null(value).try_cast("bigint")


def unit_price(
    amount: Column | str = "val", quantity: Column | str = "quant"
) -> Column:
    """Return the price per unit, or null if either input is null or non-finite, or the quantity is zero."""
    return try_divide(finite_or_null(amount), finite_or_null(quantity))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a finite double; otherwise null."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def is_inspected(label: Column | str = "insp") -> Column:
    """Return a predicate that matches only ``ok`` and ``fraud``."""
    return as_column(label).isin(OK, FRAUD)


def is_uninspected(label: Column | str = "insp") -> Column:
    """Return a predicate that matches only ``unkn``."""
    return as_column(label) == UNINSPECTED


def fraud_label(label: Column | str = "insp") -> Column:
    """Encode ``fraud`` as 1, ``ok`` as 0 and anything else as null."""
    return when(as_column(label) == FRAUD, 1).when(as_column(label) == OK, 0)


def label_group(label: Column | str = "insp") -> Column:
    """Keep the three known inspection labels and map anything else to ``other``."""
    return when(
        as_column(label).isin(OK, FRAUD, UNINSPECTED), as_column(label)
    ).otherwise("other")


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-as_column(log_odds)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )
