"""Embedding deduplication using multi-table random-hyperplane LSH, exact cosine similarity and connected components."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from auditcast.llm.frames import join_by_id, deduplicate_by_id, checkpoint_to_storage
from auditcast.llm.linking import deduplicate_profiles, link_nodes, with_components
from auditcast.operators.batches import from_matrix, to_matrix, to_vector
from auditcast.runtime import ship_package

# A signature stores the sign bits in its low MAX_BITS bits and the hash table index in the high bits.
MAX_BITS = 48
BUCKETS_PER_VECTOR = 256
# Well above cosine rounding error, so every inferred link would also pass exact verification.
ROUNDING_MARGIN = 1e-10


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    miss_chance: float = 1e-6,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
    seed: int = 0,
) -> DataFrame:
    """Link vectors in the same group whose cosine similarity, in double precision, is at least ``min_cosine``.

    Returns one row per id with ``n_links`` (the number of directly linked vectors), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether it has that id). There are no false positives, and each true
    link is missed with probability at most ``miss_chance`` at any scale: signature length grows with the largest
    group, and hash tables are added to maintain recall.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null group.
    Vectors of different dimensions are never linked. With ``group_column=None``, all vectors form one group. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_cosine must be in (0, 1] and miss_chance in (0, 1)")
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).alias("content"),
        (col(group_column) if group_column else lit(0)).alias("group"),
    )
    df = deduplicate_by_id(df, "id").withColumn(
        "space", xxhash64("group", size("content"))
    )
    digest = struct(*(xxhash64(lit(salt), "group", "content") for salt in range(2)))
    profiles = checkpoint_to_storage(
        df.select("id", "space", when(_is_comparable(), digest).alias("digest"))
    )
    group_sizes = profiles.groupBy("space").agg(count("digest").alias("size"))
    lsh = RandomHyperplaneLSH.sized_for(
        group_sizes.agg(F.max("size")).first()[0] or 1, min_cosine, miss_chance, seed
    )

    unique_profiles = deduplicate_profiles(profiles)
    nodes = join_by_id(
        df.withColumnRenamed("id", "node"),
        unique_profiles.select("node", "weight"),
        "node",
    )
    ship_package(vectors.sparkSession)
    signatures = checkpoint_to_storage(
        nodes.select("node", "space", lsh.signatures("content").alias("signatures"))
    )
    postings = signatures.select(
        "node", "space", explode("signatures").alias("signature")
    ).select(
        "node",
        lit(0).alias("band"),
        struct("space", "signature").alias("bucket"),
        lit(0).alias("spare"),
    )
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + ROUNDING_MARGIN
    links = link_nodes(
        nodes,
        postings,
        partial(_verify_cosine_pairs, min_cosine),
        partial(_verify_cosine_pairs, half_angle_cosine),
    )
    return with_components(
        profiles.drop("space"), unique_profiles, links
    ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class RandomHyperplaneLSH:
    """Cosine LSH: each table hashes a vector to the signs of ``n_bits`` random projections (Charikar 2002)."""

    n_bits: int
    n_tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, miss_chance: float, seed: int
    ) -> RandomHyperplaneLSH:
        """Choose enough bits that unrelated vectors rarely collide, and enough tables to meet the recall target."""
        n_bits = min(math.ceil(math.log2(n_vectors * BUCKETS_PER_VECTOR)), MAX_BITS)
        table_miss_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** n_bits
        return cls(
            n_bits,
            (
                math.ceil(math.log(miss_chance) / math.log(table_miss_prob))
                if table_miss_prob
                else 1
            ),
            seed,
        )

    def signatures(self, vector: Column | str) -> Column:
        """Return an array column with one signature per hash table."""

        def compute_signatures(vectors: pa.Array) -> pa.Array:
            lengths = to_vector(vectors.value_lengths())
            result = np.empty((len(vectors), self.n_tables), np.int64)
            for length in np.unique(lengths):
                result[lengths == length] = self._sign(
                    _rescale_vectors(vectors.filter(lengths == length))
                )
            return from_matrix(result)

        return arrow_udf(compute_signatures, "array<long>")(vector)

    def _sign(self, matrix: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        powers = 1 << np.arange(self.n_bits)
        sign_bits = (
            matrix @ rng.standard_normal((matrix.shape[1], self.n_bits)) > 0
            for _ in range(self.n_tables)
        )
        return np.column_stack(
            [
                bits @ powers | (table << MAX_BITS)
                for table, bits in enumerate(sign_bits)
            ]
        )


def _is_comparable() -> Column:
    is_finite = forall("content", lambda value: F.abs(value) < math.inf)
    return (
        col("group").isNotNull()
        & is_finite
        & exists("content", lambda value: value != 0)
    )


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, so norms can't overflow or underflow. Preserves cosines."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_cosine_pairs(
    min_cosine: float, left: pa.ListArray, right: pa.ListArray, pairs: np.ndarray
) -> np.ndarray:
    left_matrix = _rescale_vectors(left)
    right_matrix = _rescale_vectors(right)
    cosines = (
        left_matrix
        @ right_matrix.T
        / np.outer(
            np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
        )
    )
    return pairs & (cosines >= min_cosine)
