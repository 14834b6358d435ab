"""Compute verified links and connected components from hash buckets without materializing pairs as rows.

1. Exact duplicates collapse into one *node*, identified by their minimum id and weighted by their count.
2. Each node lists the buckets it hashes to. Buckets with the same minimum node, their *anchor*, merge into one
   group, so near-duplicates that share hundreds of buckets are shuffled to only a few groups.
3. In a large group, the nodes close to one pivot form a *core*. The triangle inequality guarantees that they all
   link, so a cluster of near-duplicates needs one comparison per node instead of one per pair.
4. A large group is partitioned into blocks. Each pair of blocks is a *tile* that one task verifies in bounded memory.
   A pair of nodes is compared only in the group of their smallest common anchor, and never within a core.
5. A tile returns one row per linked node, with its link count and the minimum reachable node within that tile.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from auditcast.llm.components import connected_components
from auditcast.llm.frames import (
    join_by_id,
    skew_aware_left_join,
    map_groups,
    checkpoint_to_storage,
)
from auditcast.operators.batches import to_vector

# Takes the contents of two lists of nodes and a boolean matrix of candidate pairs; returns the matrix of matches.
Verifier = Callable[[pa.ListArray, pa.ListArray, np.ndarray], np.ndarray]

# Block size grows with the square root of group size, up to these limits, to balance replication against task skew.
MIN_SPLIT_SIZE = 32
BLOCK_NODES = 1024
BLOCK_VALUES = 1 << 20
ANCHORS_PER_STEP = 512
# Up to this group size, pairwise comparison is cheaper than finding a core. Both produce the same links.
CROWD_NODES = 256
TILE_KEY = ("anchor", "first", "second")
LINKS_SCHEMA = "node long, n_links long, root long"


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per non-null ``digest``, with the minimum ``id`` as ``node`` and the row count as ``weight``."""
    digest_groups = profiles.filter(col("digest").isNotNull()).groupBy("digest")
    return checkpoint_to_storage(
        digest_groups.agg(F.min("id").alias("node"), count("*").alias("weight"))
    )


def link_nodes(
    nodes: DataFrame, postings: DataFrame, verify: Verifier, is_close: Verifier
) -> DataFrame:
    """Find links between nodes that share a bucket and return ``node, n_links, component_id`` for linked nodes.

    ``nodes`` has ``node``, ``weight`` and an array column ``content``. ``postings`` has ``node``, ``band``, ``bucket``
    and ``spare``, the number of the node's buckets in that band that can be skipped because it shares more than that
    with every true match. The largest buckets are skipped, which prevents boilerplate from forming groups.

    ``is_close`` uses half the distance threshold of ``verify``. Passing ``verify`` itself produces larger cores;
    components remain exact, but ``n_links`` is only an upper bound.
    """
    members = checkpoint_to_storage(
        nodes.select("node", "weight", "content").join(_anchors(postings), "node")
    )
    verify_tile = partial(_verify_tile, verify)
    large_groups = _find_large_groups(members)
    if large_groups.isEmpty():
        links = map_groups(
            _replicate_to_tiles(members.withColumn("core", lit(None).cast("long"))),
            TILE_KEY,
            verify_tile,
            LINKS_SCHEMA,
        )
    else:
        cores = _assign_cores(members, large_groups, is_close)
        members_with_cores = join_by_id(members, cores.drop("weight"), "node", "left")
        links = map_groups(
            _replicate_to_tiles(members_with_cores), TILE_KEY, verify_tile, LINKS_SCHEMA
        ).unionByName(_count_intra_core_links(cores))
    links = checkpoint_to_storage(links)
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(connected_components(links, "node", "root"), "node")


def with_components(
    profiles: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Replace each profile's digest with ``n_links, component_id, kept``. Exact duplicates count as linked."""
    components = nodes.join(links, "node", "left").select(
        "digest",
        col("weight").alias("n_rows"),
        (col("weight") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    component_id = coalesce("component_id", "id")
    columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component_id,
        "kept": component_id == col("id"),
    }
    return (
        skew_aware_left_join(
            profiles, checkpoint_to_storage(components), "digest", ["id"]
        )
        .withColumns(columns)
        .drop("digest")
    )


def _anchors(postings: DataFrame) -> DataFrame:
    """Collect the anchors of each node's shared buckets, skipping the ``spare`` largest buckets per band."""
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("n_rows")
    )
    shared_buckets = checkpoint_to_storage(
        bucket_stats.filter(col("n_rows") > 1)
    ).withColumn("crowd", col("n_rows"))
    shared_postings = skew_aware_left_join(
        postings, shared_buckets, "bucket", ["node"]
    ).filter(col("anchor").isNotNull())
    anchors_by_bucket_size = sort_array(
        collect_list(struct("crowd", "bucket", "anchor"))
    )["anchor"]
    ranked = shared_postings.groupBy("node", "band", "spare").agg(
        anchors_by_bucket_size.alias("ranked")
    )
    prefix = F.slice("ranked", 1, (size("ranked") - col("spare")).cast("int"))
    prefix_anchors = ranked.filter(size("ranked") > col("spare")).select(
        "node", explode(array_distinct(prefix))
    )
    return prefix_anchors.groupBy("node").agg(collect_set("col").alias("anchors"))


def _find_large_groups(members: DataFrame) -> DataFrame:
    """Return the ``anchor`` of each group larger than ``CROWD_NODES``, with its pivot as ``core``."""
    groups = members.select("node", explode("anchors").alias("anchor")).groupBy(
        "anchor"
    )
    group_stats = groups.agg(
        _sample_pivot("node").alias("core"), count("*").alias("n_rows")
    )
    return checkpoint_to_storage(group_stats.filter(col("n_rows") > CROWD_NODES))


def _sample_pivot(node: str) -> Column:
    """Sample a pivot by minimum hash, so it is rarely an outlier and heavily overlapping groups usually share it."""
    return min_by(node, xxhash64(node))


def _assign_cores(
    members: DataFrame, large_groups: DataFrame, is_close: Verifier
) -> DataFrame:
    """Compare each member of a large group with one pivot; return ``node, weight, core`` for those close to it."""
    memberships = skew_aware_left_join(
        members.select("node", explode("anchors").alias("anchor")),
        large_groups,
        "anchor",
        ["node"],
    )
    pivot_assignments = (
        memberships.filter(col("core").isNotNull())
        .groupBy("node")
        .agg(_sample_pivot("core").alias("core"))
    )
    contents = members.drop("anchors")
    candidates = join_by_id(contents, pivot_assignments, "node")
    n_blocks = _n_blocks(count("*"), F.sum(size("content")), lit(BLOCK_NODES))
    core_sizes = checkpoint_to_storage(
        candidates.groupBy("core").agg(
            count("*").alias("n_rows"), n_blocks.alias("n_blocks")
        )
    )

    partitioned_candidates = skew_aware_left_join(
        candidates, core_sizes, "core", ["node"]
    ).withColumn("block", pmod(F.hash("node"), "n_blocks"))
    pivots = join_by_id(
        contents,
        core_sizes.select(col("core").alias("node"), "core", "n_blocks"),
        "node",
    )
    replicated_pivots = pivots.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    blocks = partitioned_candidates.withColumn("is_pivot", lit(False)).unionByName(
        replicated_pivots.withColumn("is_pivot", lit(True))
    )
    filter_block = partial(_filter_close_to_pivot, is_close)
    return checkpoint_to_storage(
        map_groups(
            blocks, ("core", "block"), filter_block, "node long, weight long, core long"
        )
    )


def _filter_close_to_pivot(is_close: Verifier, block: pa.Table) -> pa.Table:
    is_pivot = to_vector(block["is_pivot"])
    contents = block["content"].combine_chunks()
    pair_mask = np.ones((1, len(block) - 1), bool)
    if pair_mask.any():
        pair_mask = is_close(
            contents.filter(is_pivot), contents.filter(~is_pivot), pair_mask
        )
    return block.select(["node", "weight", "core"]).take(
        np.flatnonzero(~is_pivot)[pair_mask[0]]
    )


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    totals = checkpoint_to_storage(
        cores.groupBy("core").agg(
            F.sum("weight").alias("total"), count("*").alias("n_rows")
        )
    )
    n_links = (col("total") - col("weight")).alias("n_links")
    return skew_aware_left_join(cores, totals, "core", ["node"]).select(
        "node", n_links, col("core").alias("root")
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``anchor, first, second``) that includes its ``block``.

    A group's largest core is placed in dedicated inner blocks, which are paired only with outer blocks.
    """
    memberships = members.withColumn("anchor", explode("anchors"))
    with_layouts = skew_aware_left_join(
        memberships, _plan_block_layouts(memberships), "anchor", ["node"]
    ).filter(col("n_outer").isNotNull())
    is_inner = col("core") == col("inner_core")
    member_hash = F.hash("node", "anchor")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(is_inner, n_outer + pmod(member_hash, n_inner)).otherwise(
        pmod(member_hash, n_outer)
    )
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    replicated = with_layouts.withColumn("block", block).withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    tile_columns = least("block", "other").alias("first"), greatest(
        "block", "other"
    ).alias("second")
    return replicated.select(*memberships.columns, "block", *tile_columns)


def _plan_block_layouts(memberships: DataFrame) -> DataFrame:
    """Return the largest core and the inner and outer block counts for each group with a pair to verify."""
    size_aggs = count("*").alias("n_rows"), F.sum(size("content")).alias("n_values")
    core_sizes = memberships.groupBy("anchor", "core").agg(*size_aggs)
    largest_core = F.max(
        when(col("core").isNotNull(), struct("n_rows", "n_values", "core"))
    ).alias("inner")
    groups = core_sizes.groupBy("anchor").agg(
        largest_core, *(F.sum(name).alias(name) for name in ("n_rows", "n_values"))
    )
    n_rows = col("n_rows")
    n_values = col("n_values")
    inner_rows = zeroifnull("inner.n_rows")
    inner_values = zeroifnull("inner.n_values")
    nodes_per_block = least(sqrt(MIN_SPLIT_SIZE * n_rows), lit(BLOCK_NODES))
    layouts = groups.filter(n_rows > greatest(inner_rows, lit(1))).select(
        "anchor",
        "n_rows",
        col("inner.core").alias("inner_core"),
        _n_blocks(inner_rows, inner_values, nodes_per_block).alias("n_inner"),
        _n_blocks(n_rows - inner_rows, n_values - inner_values, nodes_per_block).alias(
            "n_outer"
        ),
    )
    return checkpoint_to_storage(layouts)


def _n_blocks(n_rows: Column, n_values: Column, nodes_per_block: Column) -> Column:
    return ceil(greatest(n_rows / nodes_per_block, n_values / BLOCK_VALUES)).cast("int")


def _verify_tile(verify: Verifier, tile: pa.Table) -> pa.Table:
    nodes, weights, blocks = (
        to_vector(tile[name]) for name in ("node", "weight", "block")
    )
    anchor, left_block, right_block = (tile[name][0].as_py() for name in TILE_KEY)
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    pair_mask = ~_shares_smaller_anchor(
        tile["anchors"].combine_chunks(), anchor, left, right
    )
    if left_block == right_block:
        pair_mask &= left[:, None] < right
    if tile["core"].null_count < len(tile):
        has_core = to_vector(tile["core"].is_valid())
        cores = to_vector(tile["core"].fill_null(0))
        pair_mask &= ~(
            np.outer(has_core[left], has_core[right])
            & np.equal.outer(cores[left], cores[right])
        )
    if pair_mask.any():
        contents = tile["content"].combine_chunks()
        pair_mask = verify(contents.take(left), contents.take(right), pair_mask)
    rows, columns = pair_mask.nonzero()
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, weights[dst])
    is_linked = n_links > 0
    roots = _find_component_roots(nodes, src, dst)
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": n_links[is_linked],
            "root": roots[is_linked],
        }
    )


def _shares_smaller_anchor(
    anchors: pa.ListArray, anchor: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of the left/right row pairs that also share an anchor smaller than ``anchor``."""
    row_indices = to_vector(pc.list_parent_indices(anchors))
    flat_anchors = to_vector(anchors.flatten())
    smaller_anchors, column_indices = np.unique(
        flat_anchors[flat_anchors < anchor], return_inverse=True
    )
    row_indices = row_indices[flat_anchors < anchor]
    shares_anchor = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(smaller_anchors), ANCHORS_PER_STEP):
        in_batch = (column_indices >= start) & (
            column_indices < start + ANCHORS_PER_STEP
        )
        membership = np.zeros(
            (len(anchors), min(ANCHORS_PER_STEP, len(smaller_anchors))), np.float32
        )
        membership[row_indices[in_batch], column_indices[in_batch] - start] = 1
        shares_anchor |= membership[left] @ membership[right].T > 0
    return shares_anchor


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each row's component. Edges are row index pairs, listed in both directions."""
    order = np.argsort(nodes)
    labels = np.argsort(order)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[order[labels]]
    return nodes[order[labels]]
