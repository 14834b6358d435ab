import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditcast.llm import jobs
from auditcast.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from auditcast.llm.parity_sketch import ParitySketcher
from auditcast.llm.texts import mix_hash64
from auditcast.llm.token_sets import JaccardThreshold
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    collect_components,
    documents,
    random_words,
    apply_random_edits,
)
from tests.support import load

SKETCHERS = {
    percent: ParitySketcher(JaccardThreshold(percent / 100))
    for percent in (50, 75, 90, 100)
}


def shingles(text) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def are_similar(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def assert_equals_brute_force(result_df, texts: dict):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    assert collect_components(result_df) == brute_force_components(
        shingle_sets, are_similar
    )
    assert dict(result_df.select("doc_id", "n_shingles").collect()) == {
        k: len(v) for k, v in shingle_sets.items()
    }


def test_links_match_brute_force_with_skew_boilerplate_and_edge_cases(
    spark, as_if_huge
):
    rng = Random(0)
    hot_doc = random_words(rng, 130)
    boilerplate = random_words(rng, 60)
    word_lists = [
        apply_random_edits(rng, hot_doc, rng.randint(0, 5)) for _ in range(60)
    ]
    word_lists += [
        boilerplate + random_words(rng, rng.randint(0, 30)) for _ in range(30)
    ]
    for size in (3, 6, 9, 20, 37, 68, 260, 1030):
        original = random_words(rng, size)
        word_lists += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 35))
            for _ in range(6)
        ]
    at_threshold_words = random_words(rng, 68)
    word_lists += [at_threshold_words[:end] for end in (68, 52, 39)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "A b\tC",
        "a  B c\n",
        "É x",
        "é x",
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    assert_equals_brute_force(find_similar_documents(docs), dict(enumerate(texts)))


def test_large_sparse_cluster_has_exact_components_without_link_counts(spark):
    rng = Random(2)
    original = random_words(rng, 130)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(1, 7)))
        for _ in range(600)
    ]
    expected = brute_force_components(
        dict(enumerate(map(shingles, texts))), are_similar
    )
    result_df = find_similar_documents(documents(spark, texts), count_links=False)
    assert (
        "n_links" not in result_df.columns
        and len({component for _, component in expected.values()}) > 50
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        k: v[1] for k, v in expected.items()
    }


def test_document_duplicates_job_matches_brute_force(spark, small_dir):
    docs = load(small_dir, "documents")
    assert_equals_brute_force(
        jobs.document_duplicates(spark, small_dir), dict(zip(docs.doc_id, docs.text))
    )


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    words = random_words(Random(1), 80)
    texts = [
        " ".join(words[:75]),
        "other",
        " ".join(words),
        None,
        None,
        "other",
        (1, "other"),
    ]
    docs = documents(spark, texts).select("text", "weight", "doc_id", "kept")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [0, 1, 3, 4]


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(list(SKETCHERS)),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 2**40),
    st.booleans(),
)
def test_sets_at_threshold_share_keys_with_bounded_mismatches(
    percent, n_shared, split, seed, skew_hashes
):
    sketcher = SKETCHERS[percent]
    n_different = n_shared * 100 // percent - n_shared
    tokens = mix_hash64(
        np.arange(seed, seed + n_shared + n_different, dtype=np.uint64)
    ) >> (8 * skew_hashes)
    n_left = round(split * n_different)
    pair = np.sort(tokens[: n_left + n_shared]), np.sort(tokens[n_left:])
    band = sketcher.threshold.bands(max(map(len, pair))).start
    key_sets = [set(sketcher.keys(token_set, band).tolist()) for token_set in pair]
    for token_set, keys, other_keys in zip(pair, key_sets, key_sets[::-1]):
        assert band in sketcher.threshold.bands(len(token_set)) and keys & other_keys
        assert len(keys - other_keys) <= sketcher.threshold.max_difference_in(
            band, len(token_set)
        )
    assert sketcher.plausible_pairs([pair[0]], [pair[1]], np.ones((1, 1), bool)).all()


def test_sketches_prune_pairs_well_below_threshold():
    tokens = mix_hash64(np.arange(1, 501, dtype=np.uint64))
    assert not SKETCHERS[75].plausible_pairs(
        [np.sort(tokens[:400])], [np.sort(tokens[100:])], np.ones((1, 1), bool)
    )


def test_rejects_invalid_min_similarity(spark):
    with pytest.raises(ValueError, match="similarity"):
        find_similar_documents(documents(spark, []), min_similarity=0)
