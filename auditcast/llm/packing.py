"""Sequence packing: fit tokenised documents into as few training sequences as possible, splitting only oversized ones.

Spark counts the pieces by length and a packing plan is built from that histogram. Each piece is then assigned a slot
by its rank among pieces of the same length. This packs globally without collecting any pieces to the driver.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from auditcast.llm.frames import (
    quoted_columns,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from auditcast.llm.packing_plan import PackingPattern, plan_packing
from auditcast.llm.texts import TokenizedTexts, map_texts, lengths_to_offsets
from auditcast.llm.token_cache import ID_LIST_TYPE, ID_TYPE, TokenCache
from auditcast.operators.batches import to_vector
from auditcast.runtime import ship_package, create_small_df

# Approximate number of salt buckets used to rank pieces, regardless of skew in their lengths.
N_SALT_BUCKETS = 1 << 16
MIN_PIECES_PER_BUCKET = 64
WORDS_PER_CALL = 2000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text without truncation, append ``end_id``, and split into pieces every ``capacity`` tokens.

    Returns one row per piece with the document id, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only ``end_id``.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(tokenizer_path))
    end_token = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_piece = capacity * ID_TYPE.itemsize

    def encode_and_split(texts: pa.Array) -> list[list[bytes]]:
        encoded = (
            ids.tobytes() + end_token for ids in encoder.value.ids_by_text(texts)
        )
        return [
            [
                ids[start : start + bytes_per_piece]
                for start in range(0, len(ids), bytes_per_piece)
            ]
            for ids in encoded
        ]

    texts = deduplicate_by_id(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")), "id"
    )
    pieces = texts.select(
        "id",
        posexplode(map_texts("text", encode_and_split, "array<binary>")).alias(
            "piece", "ids"
        ),
    )
    return pieces.select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, key: tuple[str, ...] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity`` tokens. Ties on
    ``length`` are broken by ``key``, so the result doesn't depend on row order; duplicate rows each get their own
    slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    row_struct = struct(*quoted_columns(pieces.drop("sequence_id", "offset")))
    checkpointed = checkpoint_to_storage(
        pieces.select(col("length").cast("long"), row_struct.alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    ranked = _rank_by_length(checkpointed, counts, [col("row")[name] for name in key])
    assignment = _assign_to_sequences(ranked, plan_packing(counts, capacity))
    return ranked.select("row", assignment.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``documents`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    metadata_columns = col("pieces.id").alias("documents"), col("pieces.offset").alias(
        "offsets"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", concatenated_ids.alias("ids"), *metadata_columns
    )


def _rank_by_length(
    pieces: DataFrame, counts: dict[int, int], key: list[Column]
) -> DataFrame:
    """Add ``number``, a global zero-based rank by ascending length. Frequent lengths are salted to avoid skew."""
    pieces_per_bucket = max(
        sum(counts.values()) // N_SALT_BUCKETS, MIN_PIECES_PER_BUCKET
    )
    lengths = sorted(counts)
    starts = lengths_to_offsets([counts[length] for length in lengths]).tolist()
    lookup_rows = [
        (length, -(-counts[length] // pieces_per_bucket), start)
        for length, start in zip(lengths, starts)
    ]
    length_lookup = broadcast(
        create_small_df(
            pieces.sparkSession, lookup_rows, "length long, n_lanes long, first long"
        )
    )
    salted = pieces.join(length_lookup, "length").withColumn(
        "lane", pmod(xxhash64(*key), "n_lanes")
    )

    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_sizes = salted.groupBy("length", "lane", "first").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (col("first") + n_preceding).alias("before")
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("length", "lane").orderBy(*key))
        - 1
    )
    return salted.join(broadcast(bucket_offsets), ["length", "lane"]).select(
        "row", rank.alias("number")
    )


def _assign_to_sequences(ranked: DataFrame, plan: list[PackingPattern]) -> Column:
    """Map each rank to a sequence id and offset. Each pattern slot covers a run of consecutive ranks, one per sequence."""
    first_sequence_ids = lengths_to_offsets([pattern.n_sequences for pattern in plan])
    runs = sorted(
        (length, first_sequence_id, offset, pattern.n_sequences)
        for pattern, first_sequence_id in zip(plan, first_sequence_ids)
        for length, offset in zip(pattern.lengths, lengths_to_offsets(pattern.lengths))
    )
    ship_package(ranked.sparkSession)
    broadcast_runs = ranked.sparkSession.sparkContext.broadcast(
        np.array(runs, np.int64).reshape(-1, 4)
    )

    def lookup_slots(ranks: pa.Array) -> pa.Array:
        _, sequence_ids, offsets, sizes = broadcast_runs.value.T
        starts = lengths_to_offsets(sizes)
        ranks = to_vector(ranks)
        run_idx = np.searchsorted(starts, ranks, side="right") - 1
        fields = [sequence_ids[run_idx] + ranks - starts[run_idx], offsets[run_idx]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return arrow_udf(lookup_slots, "struct<sequence_id: long, offset: long>")("number")


class _Encoder:
    """A tokenizer loaded from JSON. Caches ids per word if it uses an end-of-word suffix and drops whitespace."""

    def __init__(self, tokenizer_path: str | Path):
        self._settings = Path(tokenizer_path).read_text(encoding="utf-8")
        self._marks_word_ends = bool(
            json.loads(self._settings)["model"].get("end_of_word_suffix")
        )
        self._cache = TokenCache()

    def ids_by_text(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if self._marks_word_ends and not self._ids_of(" \t\n\v\f\r"):
            return self._cache.ids_by_text(TokenizedTexts.of(texts), self._ids_by_word)
        return [np.array(self._ids_of(text), ID_TYPE) for text in texts.to_pylist()]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._settings)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_word(self, words: list[str]) -> pa.ListArray:
        chunks = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoded.word_ids, np.arange(len(batch) + 1)
            ).astype(np.int32)
            chunks.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.uint32()))
            )
        return pa.concat_arrays(chunks)
