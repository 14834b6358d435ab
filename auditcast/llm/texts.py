"""Arrow utilities for text columns: size-bounded chunking, word tokenization and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from auditcast.operators.batches import to_vector
from auditcast.runtime import ship_package

CHUNK_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Constants from the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF of type ``return_type``, treating null as empty.

    Lowers the Arrow batch size unless the session already sets it, because several copies of each batch are held
    in off-heap memory.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def as_array(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [as_array(func(chunk)) for chunk in chunks(texts, chunk_bytes)]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([as_array([]), *results])

    # Mark the UDF nondeterministic so the optimiser doesn't inline it into downstream filters and run it twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes``, so that working memory is independent of batch size."""
    offsets = lengths_to_offsets(to_vector(pc.binary_length(texts).fill_null(0)) + 1)
    chunk_ids = offsets[:-1] * round(offsets[-1] / chunk_bytes) // offsets[-1]
    for start, end in pairwise([*run_starts(chunk_ids), len(texts)]):
        yield texts[start:end].fill_null("")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, so that per-word operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, dropping empty words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts)).without_empty()

    @classmethod
    def from_lists(cls, words: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode texts that are already split into words."""
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            to_vector(encoded.indices),
            lengths_to_offsets(to_vector(words.value_lengths())),
        )

    def erase(self, pattern: str) -> TokenizedTexts:
        """Return a copy with matches of ``pattern`` removed from each word."""
        return replace(
            self, vocabulary=pc.replace_substring_regex(self.vocabulary, pattern, "")
        )

    def is_filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty words."""
        return (to_vector(pc.binary_length(self.vocabulary)) > 0)[self.codes]

    def without_empty(self) -> TokenizedTexts:
        """Return a copy with empty words dropped."""
        is_nonempty = self.is_filled()
        n_dropped = np.searchsorted(np.flatnonzero(~is_nonempty), self.bounds)
        return TokenizedTexts(
            self.vocabulary, self.codes[is_nonempty], self.bounds - n_dropped
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = to_vector(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        return split_at(values, self.bounds)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_A
    values = (values ^ (values >> 27)) * MIX_B
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_at(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into the slices between consecutive ``offsets``."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]
