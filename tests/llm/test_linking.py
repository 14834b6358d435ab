from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array, col, least, lit, when

from auditcast.llm import linking
from auditcast.llm.components import connected_components
from auditcast.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    bounded_sample,
    map_groups,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from auditcast.llm.token_sets import JaccardThreshold
from auditcast.runtime import create_small_df
from tests.llm.support import brute_force_components, documents


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    path = rng.sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *((200, n) for n in range(100, 150))]
    edges += [(rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(50)]
    edges_df = create_small_df(
        spark,
        [*edges, *edges[:9], (7000, 7000), (None, 1), (8000, None)],
        "a long, b long",
    )
    nodes = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert dict(connected_components(edges_df, "a", "b").collect()) == {
        k: v[1] for k, v in expected.items()
    }


def test_skewed_group_is_split_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 100)
    nodes_df = spark.range(1000).select(
        col("id").alias("node"), array("id").alias("content")
    )
    tiled_df = linking._replicate_to_tiles(
        nodes_df.withColumns({"anchors": array(lit(0)), "core": lit(None).cast("long")})
    )
    sizes = [
        row["count"]
        for row in tiled_df.groupBy("anchor", "first", "second").count().collect()
    ]
    assert len(sizes) == 55 and max(sizes) < 270


def test_core_nodes_are_paired_only_with_group_members_outside_the_core(spark):
    node = col("id")
    anchors = when(node < 20, array(lit(0))).otherwise(array(lit(0), lit(20)))
    columns = {
        "node": node,
        "content": array(node),
        "anchors": anchors,
        "core": when(node >= 20, 77),
    }
    tiled_df = linking._replicate_to_tiles(
        spark.range(50_020).withColumns(columns).drop("id")
    )
    counts = {
        (row.anchor, row.core): row["count"]
        for row in tiled_df.groupBy("anchor", "core").count().collect()
    }
    # The single non-core block is paired with itself and with 49 core blocks.
    assert counts == {(0, 77): 50_000, (0, None): 20 * (1 + 49)}


def test_overlapping_cores_keep_link_counts_exact(spark, as_if_huge):
    def make_matcher(max_distance):
        return lambda left, right, pairs: pairs & (
            abs(np.subtract.outer(left.flatten(), right.flatten())) <= max_distance
        )

    rng = Random(0)
    positions = {
        node: rng.choice([0, 100, 112]) + rng.randrange(16) for node in range(-30, 120)
    }
    rows = [(node, 2, [pos]) for node, pos in positions.items()]
    nodes_df = create_small_df(
        spark, rows, "node long, weight long, content array<long>"
    )
    buckets = [
        (node, 0, 2 * ((pos + 10 * shift) // 20) + shift, 0)
        for node, pos in positions.items()
        for shift in (0, 1)
    ]
    postings_df = create_small_df(
        spark, buckets, "node long, band int, bucket long, spare int"
    )
    expected = brute_force_components(positions, lambda a, b: abs(a - b) <= 10)
    actual = linking.link_nodes(
        nodes_df, postings_df, make_matcher(10), make_matcher(5)
    ).collect()
    assert {row.node: (row.n_links / 2, row.component_id) for row in actual} == expected


def test_halfway_thresholds_are_exact():
    assert JaccardThreshold(0.75).halfway().min_overlap(800) == 700
    assert (
        JaccardThreshold(0.999998).halfway().halfway().min_overlap(2_000_000)
        == 1_999_999
    )


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    def summarise(group):
        return pa.table({"low": [min(group["id"].to_pylist())], "n_rows": [len(group)]})

    df = spark.range(26_000).withColumns(
        {"a": least("id", lit(1000)), "b": col("id") % 2}
    )
    actual = dict(
        map_groups(df, ["a", "b"], summarise, "low long, n_rows long").collect()
    )
    assert actual == dict.fromkeys(range(1000), 1) | {1000: 12_500, 1001: 12_500}


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    results = [
        sorted(deduplicate_by_id(documents(spark, ordering), "doc_id").collect())
        for ordering in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and [row.doc_id for row in results[0]] == [1, 2]


def test_sample_is_bounded_and_balanced_across_strata(spark):
    df = spark.range(10_000).withColumn("is_rare", col("id") < 500)
    sample = bounded_sample(
        df, 400, when(col("is_rare"), 500).otherwise(9500), "id"
    ).collect()
    assert len(sample) == 400 and 160 < sum(row.is_rare for row in sample) < 240


def test_checkpoint_leaves_session_config_unchanged(spark):
    assert (
        checkpoint_to_storage(spark.range(5).distinct()).count() == 5
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    )
