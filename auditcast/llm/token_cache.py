"""Cache token ids so each distinct word is tokenized once. Ids are serialized as little-endian uint32 bytes."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditcast.llm.texts import TokenizedTexts, lengths_to_offsets, split_at
from auditcast.operators.batches import to_vector

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())
CACHE_BYTES = 40 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TokenCache:
    """A per-worker cache mapping words to token ids, stored in Arrow arrays of at most ``CACHE_BYTES``.

    When the cache is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_by_text(
        self, words: TokenizedTexts, encode: Callable[[list[str]], pa.ListArray]
    ) -> list[np.ndarray]:
        """Return the token ids of each text, passing only cache misses to ``encode``."""
        vocab_indices = to_vector(
            pc.index_in(self._words, words.vocabulary).fill_null(-1)
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays(
            [self._ids, encode(to_vector(uncached_words).tolist())]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])

        ids = self._ids.take(cache_indices).take(words.codes)
        while len(self._words) and self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        offsets = lengths_to_offsets(to_vector(ids.value_lengths()))[words.bounds]
        return split_at(to_vector(ids.flatten()).astype(ID_TYPE, copy=False), offsets)
