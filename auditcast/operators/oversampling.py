"""Binary class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from auditcast.functions.arrays import interpolate
from auditcast.functions.draws import random_bits, random_index, random_uniform
from auditcast.operators.neighbors import nearest_neighbors
from auditcast.operators.ordering import exact_sample_condition

COPIES_PER_RUN = 64
COPIES_PER_TASK = 1 << 20


def balance_classes(
    examples: DataFrame, k: int = 5, seed: int = 2
) -> tuple[DataFrame, int]:
    """Oversample the minority class until the classes are balanced, unless it has fewer than two rows.

    Each synthetic row is interpolated, with uniform random weight ``u``, between its base ``row_id`` and
    ``neighbor_id``, one of the base row's ``k`` nearest minority neighbours. Its one-hot vector is ``1 - u`` at
    ``slots`` plus ``u`` at ``neighbor_slots``. Synthetic rows are distributed evenly across base rows, with the
    remainder assigned at random, and are numbered per base row by ``copy_no``. Original rows have ``copy_no`` 0
    and null ``neighbor_id``, ``neighbor_slots`` and ``u``.

    Args:
        examples: ``row_id, label, numbers, slots``. Scanned multiple times.
        k: Number of neighbours to sample from.
        seed: Seed for all random sampling.

    Returns:
        The original and synthetic rows, and their total count.
    """
    original = examples.select(
        "row_id", "label", "numbers", "slots", lit(0).alias("copy_no")
    ).withColumns(
        {
            "neighbor_id": lit(None).cast("bigint"),
            "neighbor_slots": lit(None).cast("array<int>"),
            "u": lit(None).cast("double"),
        }
    )
    n_rows, n_fraud, n_keys = examples.agg(
        count("*"), F.sum("label"), F.max(size("slots"))
    ).first()
    n_minority = min(n_fraud, n_rows - n_fraud) if n_rows else 0
    if n_minority < 2 or 2 * n_minority == n_rows:
        return original, n_rows

    minority = examples.filter(col("label") == int(n_fraud == n_minority))
    copies_per_row, remainder = divmod(n_rows - 2 * n_minority, n_minority)
    has_extra_copy = exact_sample_condition(
        minority, random_bits(seed, "base", "row_id"), lambda _: remainder
    )
    neighbor_idx = random_index(
        size("neighbors"), seed, "neighbor", "copy_no", "row_id"
    ).cast("int")
    synthetic = (
        _replicate_base_rows(
            _with_neighbors(minority, n_keys, k),
            n_minority,
            copies_per_row,
            has_extra_copy,
        )
        .withColumn("neighbor", col("neighbors")[neighbor_idx])
        .withColumn("u", random_uniform(seed, "share", "copy_no", "row_id"))
        .select("*", "neighbor.*")
        .withColumn("numbers", interpolate("numbers", "neighbor_numbers", "u"))
    )
    return original.unionByName(synthetic.select(*original.columns)), 2 * (
        n_rows - n_minority
    )


def _replicate_base_rows(
    df: DataFrame, n_rows: int, copies_per_row: int, has_extra_copy: Column
) -> DataFrame:
    """Replicate each row with a one-based ``copy_no``, repartitioning first to avoid skew when fan-out is high."""
    n_copies = copies_per_row + has_extra_copy.cast("int")
    start = col("first_copy")
    chunk_starts = sequence(lit(1), n_copies, lit(COPIES_PER_RUN))
    chunks = df.filter(n_copies > 0).withColumn("first_copy", explode(chunk_starts))
    if copies_per_row > COPIES_PER_RUN:
        chunks = chunks.repartition(
            n_rows * copies_per_row // COPIES_PER_TASK + 1, "row_id", "first_copy"
        )
    return chunks.withColumn(
        "copy_no", explode(sequence(start, least(start + COPIES_PER_RUN - 1, n_copies)))
    )


def _with_neighbors(df: DataFrame, n_keys: int, k: int) -> DataFrame:
    """Add each row's ``k`` nearest other rows as ``neighbors``, including one-hot features in the distance.

    Each categorical key on which two rows differ adds 2 to their squared distance. A true neighbour is thus
    also among the nearest, by numeric features alone, of the rows that match on the same keys. Searching once
    per subset of the keys is therefore exact, and stays low-dimensional regardless of the one-hot width.
    """
    base_cols = ["row_id", "label", "numbers", "slots"]
    join_keys = [f"slot{i}" for i in range(n_keys)]
    points = df.select(*base_cols, col("numbers").alias("point"))
    if join_keys:
        key_options = [
            (lit(-1).alias(name), col("slots")[i].alias(name))
            for i, name in enumerate(join_keys)
        ]
        points = points.select(
            "*", inline(array(*(struct(*keys) for keys in product(*key_options))))
        )
    rename_map = {
        "row_id": "neighbor_id",
        "numbers": "neighbor_numbers",
        "slots": "neighbor_slots",
    }
    matches = nearest_neighbors(
        points, points.drop("label").withColumnsRenamed(rename_map), k + 1, join_keys
    )
    n_mismatches = sum(
        (col("slots")[i] != col("neighbor_slots")[i]).cast("int") for i in range(n_keys)
    )
    candidate = struct(
        (col("squared_distance") + 2 * n_mismatches).alias("distance"),
        *rename_map.values(),
    )
    return (
        matches.filter(col("row_id") != col("neighbor_id"))
        .groupBy(*base_cols)
        .agg(F.slice(sort_array(collect_set(candidate)), 1, k).alias("neighbors"))
    )
