"""Exact Jaccard similarity self-join on word shingles, pruned with parity sketches.

Most documents have no match, so the join first prunes them with one aggregation over narrow rows: a document cannot
match if its number of unique sketch blocks exceeds the maximum allowed set difference. Shingles are stored and
shuffled only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, inline, lit

from auditcast.llm import token_sets
from auditcast.llm.frames import (
    quoted_columns,
    join_by_id,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from auditcast.llm.linking import deduplicate_profiles, link_nodes, with_components
from auditcast.llm.parity_sketch import BAND_BITS, ParitySketcher
from auditcast.llm.texts import (
    GOLDEN,
    TokenizedTexts,
    map_texts,
    mix_hash64,
    run_starts,
)

PROFILE_SCHEMA = "struct<n_shingles: long, digest: binary, bands: array<struct<band: long, max_difference: long>>>"
SKETCH_SCHEMA = "struct<content: array<long>, bands: array<struct<band: long, spare: long, keys: array<long>>>>"


def find_similar_documents(
    docs: DataFrame,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    Returns one row per id with ``n_shingles``, ``n_links`` (the number of other documents directly linked),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether the id equals
    ``component_id``). Text is split on ASCII whitespace, only A-Z is lowercased, and shingles are compared by 64-bit
    hash. Sketch pruning is effective for thresholds of about 0.65 and above. If ``count_links`` is false, ``n_links``
    is omitted and the same components are found with fewer comparisons in large near-duplicate clusters.

    A text with fewer than ``shingle_words`` words produces a single shingle. Null texts and texts without words have
    no shingles and never match. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    sketcher = ParitySketcher(token_sets.JaccardThreshold(min_similarity))
    texts = docs.select(
        col(id_column).cast("long").alias("node"), col(text_column).alias("text")
    )
    texts = deduplicate_by_id(texts, "node")

    profile_col = map_texts(
        "text", partial(_compute_profiles, sketcher, shingle_words), PROFILE_SCHEMA
    )
    profiles = checkpoint_to_storage(
        texts.select(col("node").alias("id"), profile_col.alias("profile")).select(
            "id", "profile.*"
        )
    )
    distinct_nodes = deduplicate_profiles(profiles)
    keys_col = map_texts(
        "text", partial(_compute_sketch_keys, sketcher, shingle_words), "array<long>"
    )
    candidates = distinct_nodes.join(
        _find_candidate_nodes(
            texts.select("node", explode(keys_col).alias("key")), profiles
        ),
        "node",
        "semi",
    )

    sketch_col = map_texts(
        "text", partial(_sketch_shingle_sets, sketcher, shingle_words), SKETCH_SCHEMA
    )
    candidate_texts = join_by_id(texts, candidates.select("node", "weight"), "node")
    nodes = checkpoint_to_storage(
        candidate_texts.select("node", "weight", sketch_col.alias("set")).select(
            "node", "weight", "set.*"
        )
    )
    bands = nodes.select("node", inline("bands"))
    postings = bands.select("node", "band", "spare", explode("keys").alias("bucket"))
    core_threshold = sketcher.threshold.halfway() if count_links else sketcher.threshold
    links = link_nodes(
        nodes, postings, partial(_verify_jaccard_pairs, sketcher), core_threshold.verify
    )
    components = with_components(profiles.drop("bands"), distinct_nodes, links)
    return (
        components if count_links else components.drop("n_links")
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id per component of :func:`find_similar_documents`, preserving all columns."""
    unique_docs = deduplicate_by_id(docs, id_column)
    components = find_similar_documents(
        unique_docs,
        min_similarity,
        shingle_words,
        id_column,
        text_column,
        count_links=False,
    )
    deduplicated = join_by_id(
        unique_docs,
        components.filter(~col("kept")).select(id_column),
        id_column,
        "anti",
    )
    return deduplicated.select(*quoted_columns(docs))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    for hashes in words.by_text(words.hashes()):
        width = min(shingle_words, len(hashes))
        shingles = hashes[: len(hashes) - width + 1]
        for offset in range(1, width):
            shingles = shingles * GOLDEN + hashes[offset : offset + len(shingles)]
        shingles = np.sort(mix_hash64(shingles))
        yield shingles[run_starts(shingles)]


def _find_candidate_nodes(sketch_keys: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the nodes that, in at least one band, have at most ``max_difference`` blocks unique to them."""
    key_counts = sketch_keys.groupBy("key").agg(
        F.min("node").alias("id"), count("*").alias("n_holders")
    )
    band = col("key").bitwiseAND((1 << BAND_BITS) - 1).alias("band")
    unique_key_counts = (
        key_counts.filter(col("n_holders") == 1)
        .groupBy("id", band)
        .agg(count("*").alias("n_own"))
    )
    bands = profiles.select("id", inline("bands")).join(
        unique_key_counts, ["id", "band"], "left"
    )
    return bands.filter(coalesce("n_own", lit(0)) <= col("max_difference")).select(
        col("id").alias("node")
    )


def _compute_profiles(
    sketcher: ParitySketcher, shingle_words: int, texts: pa.Array
) -> list[tuple]:
    def get_band_limits(size: int) -> list[tuple[int, int]]:
        return [
            (band, sketcher.threshold.max_difference_in(band, size))
            for band in sketcher.threshold.bands(size)
        ]

    return [
        (len(shingles), token_sets.digest(shingles), get_band_limits(len(shingles)))
        for shingles in shingle_sets(texts, shingle_words)
    ]


def _compute_sketch_keys(
    sketcher: ParitySketcher, shingle_words: int, texts: pa.Array
) -> pa.Array:
    def compute_keys(shingles: np.ndarray) -> np.ndarray:
        bands = sketcher.threshold.bands(len(shingles))
        return np.concatenate(
            [shingles[:0], *(sketcher.keys(shingles, band) for band in bands)]
        )

    return token_sets.to_column(
        [compute_keys(shingles) for shingles in shingle_sets(texts, shingle_words)]
    )


def _sketch_shingle_sets(
    sketcher: ParitySketcher, shingle_words: int, texts: pa.Array
) -> list[tuple]:
    def sketch_bands(shingles: np.ndarray) -> Iterator[tuple]:
        for band in sketcher.threshold.bands(len(shingles)):
            keys = sketcher.keys(shingles, band)
            n_required_keys = (
                sketcher.threshold.max_difference_in(band, len(shingles)) + 1
            )
            yield band, max(len(keys) - n_required_keys, 0), keys.view(np.int64)

    return [
        (shingles.view(np.int64), list(sketch_bands(shingles)))
        for shingles in shingle_sets(texts, shingle_words)
    ]


def _verify_jaccard_pairs(
    sketcher: ParitySketcher, left: pa.ListArray, right: pa.ListArray, pairs: np.ndarray
) -> np.ndarray:
    left_sets = token_sets.from_column(left)
    right_sets = token_sets.from_column(right)
    return sketcher.threshold.similar_pairs(
        left_sets, right_sets, sketcher.plausible_pairs(left_sets, right_sets, pairs)
    )
