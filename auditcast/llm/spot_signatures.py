"""SpotSigs fingerprints for near-duplicate detection (Theobald, Siddharth and Paepcke 2008).

Stopwords are frequent in prose but rare in boilerplate such as menus and link lists, so the chains of content words
that follow them capture a document's main content. Fingerprints are compared by the Jaccard similarity of these chains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    md5,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from auditcast.functions.values import as_column
from auditcast.llm import token_sets
from auditcast.llm.frames import join_by_id, deduplicate_by_id, checkpoint_to_storage
from auditcast.llm.linking import deduplicate_profiles, link_nodes, with_components
from auditcast.llm.texts import (
    GOLDEN,
    TokenizedTexts,
    map_texts,
    mix_hash64,
    lengths_to_offsets,
    split_at,
)
from auditcast.operators.batches import to_vector

# Stopwords: articles, prepositions, conjunctions and auxiliaries in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an of and to in is are was were be it that this for on with as at by from have has had can will
    der die das den dem des ein eine und ist sind zu von mit im auf für nicht sich als auch
    le la les un une de du et est en que qui dans pour par pas au avec sur ce
    el los las una y es del al por con para se no su lo
    """.split())
FINGERPRINT_SCHEMA = (
    "struct<signatures: array<long>, packed: binary, length_class: int>"
)


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor followed by ``chain_length`` content words spaced ``spot_distance`` apart.

    Anchors are the ``common_words`` and the first word of each text. After ``max_gap`` words without an anchor, as in
    tables or other languages, one in eight distinct words (by hash) is a fallback anchor, so the whole text is covered.
    """

    common_words: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    max_gap: int = 20

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct of the full text's sorted ``signatures``, their ``packed`` bytes and their ``length_class``.

        Case and punctuation are ignored. Each occurrence of a repeated chain produces a distinct signature. Text that
        is null or has no letters or digits produces no signatures.
        """
        return map_texts(text, self._fingerprints, FINGERPRINT_SCHEMA)

    def signature_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted signatures of each text."""
        words = (
            TokenizedTexts.of(pc.utf8_lower(texts))
            .erase(r"[^\pL\pM\pN]+")
            .without_empty()
        )
        is_stopword = to_vector(
            pc.is_in(words.vocabulary, pa.array(self.common_words, pa.string()))
        )[words.codes]
        hashes = words.hashes()
        content_offsets = lengths_to_offsets(~is_stopword)
        anchors = self._anchors(words, is_stopword, hashes)
        anchor_offsets = np.searchsorted(anchors, words.bounds)
        content_hashes = np.append(hashes[~is_stopword], np.uint64(0))
        content_end = np.repeat(
            content_offsets[words.bounds[1:]], np.diff(anchor_offsets)
        )
        chains = hashes[anchors]
        for step in range(1, self.chain_length + 1):
            positions = content_offsets[anchors + 1] + step * self.spot_distance - 1
            chains = (
                chains * GOLDEN
                + content_hashes[np.where(positions < content_end, positions, -1)]
            )
        return [
            _multiset_to_set(np.sort(text_chains))
            for text_chains in split_at(mix_hash64(chains), anchor_offsets)
        ]

    def _anchors(
        self, words: TokenizedTexts, is_stopword: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        is_anchor = is_stopword.copy()
        positions = np.arange(len(hashes))
        is_anchor[words.bounds[words.bounds < len(hashes)]] = True
        gaps = positions - np.maximum.accumulate(positions * is_anchor)
        return np.flatnonzero(is_anchor | ((gaps > self.max_gap) & (hashes & 7 == 0)))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        sets = self.signature_sets(texts)
        packed = pa.array(
            [signatures.astype("<u8").tobytes() for signatures in sets], pa.binary()
        )
        length_classes = pa.array(
            [max(len(signatures) - 1, 0).bit_length() for signatures in sets],
            pa.int32(),
        )
        fields = [token_sets.to_column(sets), packed, length_classes]
        return pa.StructArray.from_arrays(
            fields, ["signatures", "packed", "length_class"]
        )


def fingerprint_similarity(
    first: Column | str, second: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``min_similarity``.

    Two empty fingerprints have similarity 1. The intersection is skipped if the set sizes alone rule out a match.
    """
    left = as_column(first)["signatures"]
    right = as_column(second)["signatures"]
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    overlap = array(F.size(array_intersect(left, right)))
    passing = F.filter(
        transform(overlap, lambda n: n / (min_size + max_size - n)),
        lambda sim: sim >= min_similarity,
    )
    similarity = when(max_size == 0, 1.0).when(
        min_size / max_size >= min_similarity, get(passing, 0)
    )
    return coalesce(similarity, lit(0.0))


def find_matching_documents(
    docs: DataFrame,
    min_similarity: float = 0.75,
    spot_sigs: SpotSigs = SpotSigs(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link all documents whose fingerprints have a Jaccard similarity of at least ``min_similarity``.

    Fingerprints are partitioned by length, and each partition indexes just enough of its members' rarest signatures
    to miss no match (prefix filtering). Returns ``n_signatures``, ``n_links``, ``component_id`` and ``kept`` per id.
    Empty fingerprints match nothing. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    threshold = token_sets.JaccardThreshold(min_similarity)
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    fingerprints = (
        deduplicate_by_id(texts, "id")
        .select("id", spot_sigs.fingerprint("text").alias("print"))
        .select("id", "print.*")
    )
    size = F.size("signatures").cast("long")
    digest = when(size > 0, unhex(md5("packed")))
    fingerprints = checkpoint_to_storage(
        fingerprints.withColumns({"n_signatures": size, "digest": digest}).drop(
            "packed"
        )
    )
    distinct = deduplicate_profiles(fingerprints)
    contents = fingerprints.withColumnsRenamed({"id": "node", "signatures": "content"})
    nodes = join_by_id(contents, distinct.select("node", "weight"), "node")
    links = link_nodes(
        nodes,
        _build_postings(nodes, min_similarity),
        threshold.verify,
        threshold.halfway().verify,
    )
    components = with_components(
        fingerprints.select("id", "n_signatures", "digest"), distinct, links
    )
    return components.withColumnRenamed("id", id_column)


def _build_postings(nodes: DataFrame, min_similarity: float) -> DataFrame:
    """Emit a posting per signature for its set's length class and each higher class that could contain a match."""
    size = col("n_signatures")
    bands = sequence(
        col("length_class").cast("long"), ceil(log2(size / min_similarity + 0.5))
    )
    suffix_length = greatest(floor(size * min_similarity) - 1, lit(0))
    banded = nodes.select(
        "node", "content", explode(bands).alias("band"), suffix_length.alias("spare")
    )
    exploded = banded.select(
        "node", "band", "spare", explode("content").alias("signature")
    )
    return exploded.select(
        "node", "band", "spare", xxhash64("band", "signature").alias("bucket")
    )


def _multiset_to_set(chains: np.ndarray) -> np.ndarray:
    """Convert a sorted multiset to a set, preserving Jaccard similarities."""
    occurrence_index = np.arange(len(chains)) - np.searchsorted(chains, chains)
    return np.sort(chains + occurrence_index.astype(np.uint64) * GOLDEN)
