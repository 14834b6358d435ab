"""Byte-level byte-pair encoding (BPE) and decoding of full texts, using a tokenizer JSON file."""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from auditcast.llm.texts import TokenizedTexts, map_texts, lengths_to_offsets
from auditcast.llm.token_cache import ID_LIST_TYPE, ID_TYPE, TokenCache

# The pattern that byte-level tokenizers use to split text into words before applying merges.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unassigned or recently assigned code points. Regex engines disagree on whether these are letters.
UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
CHUNK_BYTES = 2 << 20
REMOVED_TOKEN_ID = -1


def encode(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Encode the full text as token ids, packed as little-endian unsigned 32-bit integers.

    Null or empty text produces no ids. Special tokens in the text map to their own ids, and none are added.
    """
    model = _broadcast_model(tokenizer_path)
    return map_texts(
        text, lambda texts: model.value.encode(texts), "binary", CHUNK_BYTES
    )


def decode(ids: Column | str, tokenizer_path: str | Path) -> Column:
    """Decode packed token ids from :func:`encode` into text, including special tokens.

    Null input produces an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = _broadcast_model(tokenizer_path)
    return map_texts(
        ids, lambda packed: model.value.decode(packed), "string", CHUNK_BYTES
    )


def encode_and_decode(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Return a struct of ``ids`` (see :func:`encode`) and ``decoded`` text (see :func:`decode`) in one Python pass."""
    model = _broadcast_model(tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, model.value.decode(ids)], ["ids", "decoded"]
        )

    return map_texts(
        text, round_trip, "struct<ids: binary, decoded: string>", CHUNK_BYTES
    )


class BytePairModel:
    """A BPE vocabulary and its ranked merges. Its size depends on the tokenizer file, not on the input data."""

    def __init__(self, tokenizer_path: str | Path):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._n_ids = max([*vocab.values(), *self._special.values()]) + 1
        self._byte_ids = [
            vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self._ranks = {
            left * self._n_ids + right: rank
            for rank, (left, right, _) in enumerate(self._merges)
        }

        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - self._special.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._n_ids + 1)]
        )
        alternation = "|".join(
            map(regex.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({alternation or '(?!)'})")
        self._cache = TokenCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        has_unassigned = pc.match_substring_regex(
            texts, UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        words = pa.array(
            map(self._split, texts.to_pylist(), has_unassigned),
            pa.list_(pa.string()),
            size=len(texts),
        )
        ids = self._cache.ids_by_text(
            TokenizedTexts.from_lists(words),
            lambda uncached: pa.array(map(self._merge, uncached), ID_LIST_TYPE),
        )
        return pa.array([token_ids.tobytes() for token_ids in ids], pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Concatenate the token bytes for each row and decode them as UTF-8."""
        rows = [np.frombuffer(packed, ID_TYPE) for packed in packed_ids.to_pylist()]
        token_bytes = self._spellings.take(
            np.minimum(np.concatenate(rows), self._n_ids)
        )
        offsets = lengths_to_offsets([len(ids) for ids in rows]).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _split(self, text: str, has_unassigned: bool) -> list[str]:
        words = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                words.append(part)
            elif has_unassigned:
                pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
                words += [part[start:end] for _, (start, end) in pretokens]
            else:
                words += PRETOKENIZE_PATTERN.findall(part)
        return words

    def _merge(self, word: str) -> list[int]:
        """Apply BPE merges to a word in O(n log n), lowest rank first and breaking ties left to right.

        Symbols form a doubly linked list. Heap entries invalidated by a merge are deleted lazily: a popped entry
        is skipped if the symbols at its position no longer match the pair for its rank.
        """
        if word in self._special:
            return [self._special[word]]
        get_rank = self._ranks.get
        merges = self._merges
        n_ids = self._n_ids
        byte_ids = self._byte_ids
        symbols = [byte_ids[byte] for byte in word.encode()]
        end = len(symbols)
        prev_links = list(range(-1, end))
        next_links = list(range(1, end + 1))
        ranked_pairs = [
            (get_rank(symbols[pos] * n_ids + symbols[pos + 1]), pos)
            for pos in range(end - 1)
        ]
        heap = [entry for entry in ranked_pairs if entry[0] is not None]
        heapify(heap)
        symbols.append(REMOVED_TOKEN_ID)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, REMOVED_TOKEN_ID
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (
                prev_pos >= 0
                and (rank := get_rank(symbols[prev_pos] * n_ids + merged)) is not None
            ):
                heappush(heap, (rank, prev_pos))
            if (
                next_pos < end
                and (rank := get_rank(merged * n_ids + symbols[next_pos])) is not None
            ):
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != REMOVED_TOKEN_ID]


def _broadcast_model(tokenizer_path: str | Path) -> Broadcast[BytePairModel]:
    return SparkSession.active().sparkContext.broadcast(BytePairModel(tokenizer_path))


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex")
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or affixes"
        )
