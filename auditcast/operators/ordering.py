"""Prefix sums and row positions over groups that are too large for one window partition.

These operators range-partition the rows, aggregate each range, and add the totals of the preceding ranges as
an offset to a window within each range. No single task has to process a whole group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from auditcast.runtime import materialize

DRAW_RANGE_BITS = 14
MAX_SORTED_DRAWS = 100_000


def with_exclusive_prefix_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its sum over the preceding rows of the ``by`` group.

    ``order`` must be unique within a group.
    """
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    group_key = struct(lit(0), *by).alias("_group")
    preceding_ranges = _preceding_rows_window(["_group"], ["_range"])
    offsets = (
        partitioned.groupBy(group_key, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns({name: _sum_over(col(name), preceding_ranges) for name in amounts})
    )
    preceding_rows = _preceding_rows_window(["_group", "_range"], order)
    totals = [
        (col(name) + _sum_over(amount, preceding_rows)).alias(name)
        for name, amount in amounts.items()
    ]
    return (
        partitioned.select("*", group_key)
        .join(offsets, ["_group", "_range"])
        .select(*rows.columns, *totals)
    )


def with_random_position(
    rows: DataFrame, random_key: Column, by: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``position``, ordered by ``random_key`` within each group. ``by`` must be low-cardinality.

    ``random_key`` must be a unique, uniformly distributed 64-bit value, so its leading bits give balanced
    buckets. The offset table has at most ``2 ** DRAW_RANGE_BITS`` rows per group, regardless of input size.
    """
    bucketed = rows.withColumns(
        {"_draw": random_key, "_range": _hash_bucket(random_key, DRAW_RANGE_BITS)}
    )
    counts = bucketed.groupBy(*by, "_range").count()
    offsets = counts.select(
        *by,
        "_range",
        _sum_over(col("count"), _preceding_rows_window(by, ["_range"])).alias(
            "_offset"
        ),
    )
    position = (
        col("_offset")
        + row_number().over(Window.partitionBy(*by, "_range").orderBy("_draw"))
        - 1
    )
    return bucketed.join(broadcast(offsets), [*by, "_range"]).select(
        *rows.columns, position.alias("position")
    )


def exact_sample_condition(
    rows: DataFrame, random_key: Column, sample_size_fn: Callable[[int], int]
) -> Column:
    """Return a predicate matching exactly the ``sample_size_fn(n)`` of the n rows with the lowest ``random_key``.

    Per-bucket counts identify the bucket that contains the cutoff. That bucket is subdivided until it has at
    most ``MAX_SORTED_DRAWS`` rows, and only those are sorted.
    """
    keys = rows.select(random_key.alias("draw"))
    n_needed = None
    for bits in range(DRAW_RANGE_BITS, 64, DRAW_RANGE_BITS):
        bucket = _hash_bucket(col("draw"), bits)
        counts = keys.groupBy(bucket.alias("range")).count().toArrow().sort_by("range")
        offsets = [0, *counts["count"].to_numpy().cumsum().tolist()]
        n_needed = n_needed or sample_size_fn(offsets[-1])
        if not n_needed:
            return lit(False)
        cutoff_idx = bisect_left(offsets, n_needed) - 1
        keys = keys.filter(bucket == counts["range"][cutoff_idx].as_py())
        n_needed = n_needed - offsets[cutoff_idx]
        if counts["count"][cutoff_idx].as_py() <= MAX_SORTED_DRAWS:
            break
    return (
        random_key <= keys.orderBy("draw").limit(n_needed).agg(F.max("draw")).first()[0]
    )


def _hash_bucket(random_key: Column, bits: int) -> Column:
    return shiftright(random_key, 64 - bits)


def _preceding_rows_window(by: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(amount: Column, window) -> Column:
    return coalesce(F.sum(amount).over(window), lit(0))
