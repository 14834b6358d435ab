"""Vocabularies that map seller and product keys to integer codes and one-hot indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from auditcast.operators.joins import lookup_join, estimate_row_bytes
from auditcast.runtime import materialize, create_small_df

KEYS = ("id", "prod")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each key's distinct values to zero-based codes, assigned in sorted order.

    Attributes:
        codes: Lookup table with columns ``key_name, key_value, code, n_reports``.
        sizes: The number of distinct values per key.
        sizes_in_bytes: The estimated lookup table size per key, which determines whether it is broadcast.
    """

    codes: DataFrame
    sizes: dict[str, int]
    sizes_in_bytes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str] = KEYS) -> Vocabulary:
        """Build a vocabulary from the non-null values of ``keys`` in ``df``.

        Values are sorted globally and numbered within each partition. Only one summary row per partition
        and key is collected, to compute the offsets that make the codes consecutive.
        """
        values_df = df.unpivot([], list(keys), "key_name", "key_value").filter(
            col("key_value").isNotNull()
        )
        counts_df = values_df.groupBy("key_name", "key_value").agg(
            count("*").alias("n_reports")
        )
        run_id = concat_ws(":", "key_name", spark_partition_id())
        sorted_df = counts_df.orderBy("key_name", "key_value")
        indexed_df = materialize(
            sorted_df.withColumns(
                {"run": run_id, "code": monotonically_increasing_id()}
            )
        )
        summary_df = indexed_df.groupBy("run", "key_name").agg(
            F.min("code"), count("*"), F.sum(estimate_row_bytes(indexed_df))
        )
        sizes = dict.fromkeys(keys, 0)
        sizes_in_bytes = dict.fromkeys(keys, 0)
        offsets = {}
        for run, key, min_code, size, size_in_bytes in sorted(
            summary_df.collect(), key=lambda row: row[2]
        ):
            offsets[run] = sizes[key] - min_code
            sizes[key] += size
            sizes_in_bytes[key] += size_in_bytes
        offsets_df = broadcast(
            create_small_df(
                df.sparkSession, list(offsets.items()), "run string, shift bigint"
            )
        )
        codes_df = indexed_df.join(offsets_df, "run").withColumn(
            "code", col("code") + col("shift")
        )
        return cls(
            materialize(codes_df.select("key_name", "key_value", "code", "n_reports")),
            sizes,
            sizes_in_bytes,
        )

    @classmethod
    def from_codes(cls, codes: DataFrame, keys: Sequence[str] = KEYS) -> Vocabulary:
        """Build a vocabulary from a stored table of codes."""
        sizes = dict.fromkeys(keys, 0)
        sizes_in_bytes = dict.fromkeys(keys, 0)
        summary_df = codes.groupBy("key_name").agg(
            count("*"), F.sum(estimate_row_bytes(codes))
        )
        for key, size, size_in_bytes in summary_df.collect():
            sizes[key], sizes_in_bytes[key] = size, size_in_bytes
        return cls(codes, sizes, sizes_in_bytes)

    @property
    def width(self) -> int:
        """The one-hot vector length: one slot per value, plus one per key for unseen values."""
        return sum(size + 1 for size in self.sizes.values())

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<key>_code`` for every key. Null and unseen values get a null code."""
        for key, size_in_bytes in self.sizes_in_bytes.items():
            lookup_df = self.codes.filter(col("key_name") == key).select(
                col("key_value").alias(key),
                col("code").alias(f"{key}_code"),
                "n_reports",
            )
            df = lookup_join(df, lookup_df, [key], size_in_bytes)
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace every key with its code."""
        encoded_df = self.with_codes(df).withColumns(
            {key: col(f"{key}_code") for key in self.sizes}
        )
        return encoded_df.select(*df.columns)

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``<key>_slot`` for every key: the index of its value in the one-hot vector."""
        slots, offset = [], 0
        for key, size in self.sizes.items():
            slots.append(
                (offset + coalesce(f"{key}_code", lit(size))).alias(f"{key}_slot")
            )
            offset += size + 1
        return self.with_codes(df).select(*df.columns, *slots)
