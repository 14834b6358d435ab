"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from auditcast.runtime import ship_package, repartition_by_key

BROADCAST_BYTES = 32 << 20
HOT_KEYS = 10_000
VISITS_PER_LANE = 50_000


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row in a table of numeric and string columns."""
    string_bytes = [
        octet_length(name) for name, dtype in table.dtypes if dtype == "string"
    ]
    return sum(string_bytes, lit(8 * (len(table.columns) + 1)).cast("bigint"))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a table of numeric and string columns, and add a broadcast hint if it fits in ``BROADCAST_BYTES``."""
    return (
        broadcast(table)
        if (table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0)
        <= BROADCAST_BYTES
        else table
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    table_bytes: int,
    row_key: Sequence[str] = ("row_id",),
    frequency: str = "n_reports",
) -> DataFrame:
    """Left-join ``rows``, identified by ``row_key``, to a lookup table with one row per join key.

    The ``frequency`` column of ``table`` holds each key's row count. The table is broadcast if ``table_bytes`` is
    within ``BROADCAST_BYTES``. Otherwise only its ``HOT_KEYS`` most frequent keys are broadcast, and their rows are
    salted to avoid skew in the shuffle join for the remaining keys.
    """
    join_keys = list(join_keys)
    value_cols = [name for name in table.columns if name not in (*join_keys, frequency)]
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), join_keys, "left").select(
            *rows.columns, *value_cols
        )

    hot_keys_df = table.orderBy(desc(frequency), *join_keys).limit(HOT_KEYS)
    hot_joined_df = rows.join(
        broadcast(hot_keys_df.select(*join_keys, struct(*value_cols).alias("_hot"))),
        join_keys,
        "left",
    )
    is_hot_or_null = greatest(
        col("_hot").isNotNull(), *(col(key).isNull() for key in join_keys)
    )
    # A constant salt for the other rows would be optimised out of the join key.
    key_hash = xxhash64(*join_keys)
    salted_df = hot_joined_df.withColumn(
        "_salt", when(is_hot_or_null, xxhash64(*row_key)).otherwise(key_hash)
    )
    lookup_df = table.select(
        *join_keys, key_hash.alias("_salt"), struct(*value_cols).alias("_rest")
    )
    joined_df = salted_df.join(lookup_df, [*join_keys, "_salt"], "left").withColumn(
        "_found", coalesce("_hot", "_rest")
    )
    return joined_df.select(*rows.columns, "_found.*")


def cogroup_by_cell(
    query_df: DataFrame,
    reference_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_cells: float,
    visitor_id: str = "row_id",
) -> DataFrame:
    """Cogroup both DataFrames by ``cell`` and apply ``func(queries, references)`` to each group.

    ``n_cells`` is the approximate number of cells. The caller must bound the reference rows per cell. Query rows
    are unbounded: a skewed cell is salted by ``visitor_id`` into buckets of about ``VISITS_PER_LANE`` rows, and its
    reference rows are replicated to each bucket. ``query_df`` is read twice, so it should be materialised.
    """
    ship_package(query_df.sparkSession)
    bucket_counts = query_df.groupBy("cell").agg(
        ceil(count("*") / VISITS_PER_LANE).alias("_lanes")
    )
    if 32 * n_cells <= BROADCAST_BYTES:
        bucket_counts = broadcast(bucket_counts)
    query_salt = pmod(xxhash64(visitor_id), col("_lanes"))
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_lanes") - 1))

    def group_by_salted_key(rows: DataFrame, salt: Column) -> GroupedData:
        salted_df = rows.join(bucket_counts, "cell").select(
            *rows.columns, salt.alias("_lane")
        )
        return repartition_by_key(salted_df, "cell", "_lane").groupBy("cell", "_lane")

    cogrouped = group_by_salted_key(query_df, query_salt).cogroup(
        group_by_salted_key(reference_df, all_salts)
    )
    return cogrouped.applyInArrow(
        lambda left, right: func(left.drop_columns("_lane"), right), schema
    )
