import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, when
from tokenizers import Tokenizer

from auditcast.llm import jobs, packing
from auditcast.llm.packing_plan import PackingPattern, plan_packing
from auditcast.llm.token_cache import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import load, to_pandas


def count_packed_lengths(plan) -> Counter:
    return sum(
        (
            Counter({length: pattern.n_sequences})
            for pattern in plan
            for length in pattern.lengths
        ),
        Counter(),
    )


def assert_contiguous(pieces, capacity):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= capacity


def reference_pieces(tokenizer_name, texts: dict, capacity) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(capacity, len(ids), capacity))
        pieces += [
            (doc_id, i, i * capacity, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    return pieces


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 7) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_once_within_capacity(counts):
    plan = plan_packing(counts, 40)
    assert count_packed_lengths(plan) == counts and all(
        0 < sum(lengths) <= 40 and n_sequences > 0 for lengths, n_sequences in plan
    )
    assert len(plan) <= 6 * len(counts)


def test_exact_fit_outperforms_best_fit_decreasing():
    assert plan_packing({51: 6, 27: 6, 26: 6, 23: 12}, 100) == [
        PackingPattern((51, 26, 23), 6),
        PackingPattern((27, 27, 23, 23), 3),
    ]


def test_falls_back_to_best_fit_without_enough_pieces_for_exact_fit():
    plan = plan_packing({60: 1, 55: 1, 20: 1, 37: 1}, 100)
    assert sorted(plan) == [PackingPattern((55, 20), 1), PackingPattern((60, 37), 1)]


def test_packs_a_billion_pieces_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 10**5).astype(int) % 2048 + 1
    counts = {
        length: count * 10**4 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        sum(pattern.n_sequences for pattern in plan_packing(counts, 2048))
        < 1.0005 * lengths.sum() * 10**4 / 2048
    )


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_packed_tokens_match_reference_tokenizer(spark, name):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ΟΔΟΣ it's\x1c ́a b<|endoftext|> İ\x0b12",
                "a " * 63,
                "a " * 64,
            ]
        )
    )
    docs = documents(spark, [*texts.items(), (4, texts[4]), (None, "no id")])
    packed_df = packing.pack(
        packing.tokenize_and_split(docs, resolve_tokenizer_path(name), capacity=64),
        capacity=64,
    )
    pieces = to_pandas(packed_df, "doc_id", "piece")
    assert [row[:5] for row in pieces.itertuples(index=False)] == reference_pieces(
        name, texts, 64
    )
    assert_contiguous(pieces, 64)
    sequences = (
        to_pandas(packing.assemble_sequences(packed_df)).set_index("sequence_id").ids
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces.itertuples()
    )


def test_packing_job_uses_near_optimal_sequence_count(spark, medium_dir):
    docs = load(medium_dir, "documents")
    pieces = to_pandas(jobs.packed_sequences(spark, medium_dir), "doc_id", "piece")
    expected = reference_pieces(
        jobs.WORD_TOKENIZER, dict(zip(docs.doc_id, docs.text)), 2048
    )
    assert [row[:5] for row in pieces.itertuples(index=False)] == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    assert_contiguous(pieces, 2048)
    assert pieces.sequence_id.nunique() < pieces.length.sum() / 2048 + 2


def test_packing_is_order_independent_with_skewed_lengths_and_duplicates(
    spark, many_partitions
):
    length = (
        when(col("id") % 2 == 0, 7).otherwise(col("id") % 2999 % 20 + 1).alias("length")
    )
    doc_id = (col("id") % 2999).alias("doc_id")
    pieces_df = with_conflicting_columns(
        spark.range(3000).select(doc_id, length, lit(0).alias("offset"))
    )
    result, reordered_result = (
        to_pandas(packing.pack(df, 20, key=("doc_id",)), "sequence_id", "offset")
        for df in (pieces_df, pieces_df.orderBy(desc("doc_id")))
    )
    assert len(result) == 3000 and result.equals(reordered_result)
    assert_contiguous(result, 20)


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        packing.pack(
            spark.range(2).withColumn("length", lit(length).cast("int")),
            20,
            key=("id",),
        )
