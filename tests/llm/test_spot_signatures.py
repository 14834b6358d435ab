from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from auditcast.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSigs,
    fingerprint_similarity,
    find_matching_documents,
)
from auditcast.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    collect_components,
    documents,
    random_words,
    evaluate_column,
    apply_random_edits,
)


def random_prose(rng: Random, n_words: int) -> list[str]:
    return [
        rng.choice(COMMON_WORDS[:5]) if n % 4 == 1 else f"w{rng.randrange(6)}"
        for n in range(n_words)
    ]


def chains(text: str, length: int = 3, distance: int = 1) -> Counter:
    words, chain_counts = text.split(), Counter()
    for index, antecedent in enumerate(words):
        if antecedent in COMMON_WORDS or not index:
            content_words = [
                word for word in words[index + 1 :] if word not in COMMON_WORDS
            ]
            chain_counts[
                antecedent, *content_words[distance - 1 :: distance][:length]
            ] += 1
    return chain_counts


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total() if a or b else 1.0


def compute_similarities(
    spark, pairs, spot_sigs=SpotSigs(), threshold=0.0
) -> list[float]:
    fingerprints_df = create_small_df(spark, pairs, "a string, b string").select(
        *(spot_sigs.fingerprint(c).alias(c) for c in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("a", "b", threshold)
        ).collect()
    ]


@pytest.mark.parametrize(("length", "distance", "at_least"), [(3, 1, 0.0), (2, 2, 0.6)])
def test_similarity_matches_multiset_jaccard_of_chains(
    spark, length, distance, at_least
):
    rng = Random(0)
    originals = [random_prose(rng, size) for size in (2, 10, 50, 300, 300, 300)]
    pairs = [
        (" ".join(words), " ".join(apply_random_edits(rng, words, n * n)))
        for n, words in enumerate(originals)
    ]
    pairs += [
        ("", ""),
        ("", "the end"),
        (pairs[3][0], pairs[3][0][:200].rpartition(" ")[0]),
    ]
    expected = [
        jaccard(chains(a, length, distance), chains(b, length, distance))
        for a, b in pairs
    ]
    actual = compute_similarities(
        spark, pairs, SpotSigs(chain_length=length, spot_distance=distance), at_least
    )
    assert actual == pytest.approx(
        [similarity * (similarity >= at_least) for similarity in expected]
    )


def test_similarity_ignores_case_punctuation_and_short_menus(spark):
    text = (
        "Rain fell on the quiet harbour town and the boats stayed firmly moored there"
    )
    assert compute_similarities(
        spark,
        [(text, text.upper().replace(" ", ",  ") + " | Home | News"), (None, "...")],
    ) == [1, 1]


def test_fingerprint_covers_full_text_without_stopwords(spark):
    words = random_words(Random(0), 3000)
    (similarity,) = compute_similarities(
        spark, [(" ".join(words[:2000]), " ".join(words[:1000] + words[2000:]))]
    )
    assert 0.25 < similarity < 0.42


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "of the", " ".join(random_words(Random(0), 90))] * 2
    actual = evaluate_column(spark, texts, SpotSigs().fingerprint("text"))
    expected = [SpotSigs().signature_sets(pa.array([text or ""]))[0] for text in texts]
    assert [bytes(row.packed) for row in actual] == [
        signatures.tobytes() for signatures in expected
    ]
    assert [len(row.signatures) for row in actual[:5]] == [0, 0, 0, 0, 1]


def test_matches_equal_brute_force(spark):
    rng = Random(1)
    originals = [random_prose(rng, size) for size in (12, 30, 62, 62, 126, 250)]
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randint(0, 4)))
        for words in originals * 8
    ] + ["", ""]
    expected = brute_force_components(
        dict(enumerate(map(chains, texts))), lambda a, b: a and jaccard(a, b) >= 0.75
    )
    docs_df = documents(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id"), (len(texts), None)]
    )
    assert collect_components(find_matching_documents(docs_df)) == expected | {
        len(texts): (0, len(texts))
    }


def test_empty_table_has_no_matches(spark):
    assert find_matching_documents(documents(spark, [])).collect() == []
