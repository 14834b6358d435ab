import math

import numpy as np
import pytest

from auditcast.llm.embedding_dedup import (
    RandomHyperplaneLSH,
    find_near_duplicate_vectors,
)
from auditcast.runtime import create_small_df
from tests.llm.support import (
    brute_force_components,
    collect_components,
    with_conflicting_columns,
)

COLUMNS = "vec_id long, embedding array<double>, label int"


def are_close(one, other) -> bool:
    (a, label), (b, other_label) = one, other
    if (
        label is None
        or label != other_label
        or not a
        or not b
        or len(a) != len(b)
        or None in a + b
    ):
        return False
    if not all(map(math.isfinite, a + b)) or not any(a) or not any(b):
        return False
    return np.dot(np.divide(a, math.hypot(*a)), np.divide(b, math.hypot(*b))) >= 0.98


def test_links_match_brute_force_with_skew_and_edge_case_vectors(spark, as_if_huge):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 24))
    cluster_ids = [0] * 70 + list(range(30)) * 3
    vectors = [
        ((centroids[n] + rng.normal(0, 0.14, 24)).tolist(), int(rng.random() < 0.2))
        for n in cluster_ids
    ]
    vectors += [
        ((centroids[0] + rng.normal(0, 0.05, 24)).tolist(), 0) for _ in range(80)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    vectors += (
        [vectors[0]] * 5
        + [(vector, 0) for vector in invalid_vectors * 2]
        + [(vectors[1][0], None)] * 2
    )
    vectors += [([scale, scale], 0) for scale in (1.0, 1e300, 1e-300, -1.0)]
    rows = [(3 * index - 50, *vector) for index, vector in enumerate(vectors)]
    expected = brute_force_components({row[0]: row[1:] for row in rows}, are_close)
    df = with_conflicting_columns(
        create_small_df(spark, [*rows, *rows[:4], (None, *vectors[0])], COLUMNS)
    )
    assert collect_components(find_near_duplicate_vectors(df)) == expected
    assert len({n_links for n_links, _ in expected.values()}) > 15


def test_compares_all_vectors_without_group_column(spark):
    df = create_small_df(
        spark, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None), (3, [1.0, 0.3], 2)], COLUMNS
    )
    assert collect_components(find_near_duplicate_vectors(df, group_column=None)) == {
        1: (1, 1),
        2: (2, 1),
        3: (1, 1),
    }


@pytest.mark.parametrize("n_vectors", [1, 10**4, 10**11])
def test_false_negative_rate_is_bounded_at_every_size(n_vectors):
    lsh = RandomHyperplaneLSH.sized_for(n_vectors, 0.98, 1e-6, seed=0)
    assert 2**lsh.n_bits >= n_vectors
    assert (1 - (1 - math.acos(0.98) / math.pi) ** lsh.n_bits) ** lsh.n_tables <= 1e-6
