"""Exact pairwise matching and clustering within candidate groups, without materializing node pairs.

Near-duplicates share many overlapping groups, and one group may hold a third of all rows. Each node
is therefore assigned one *primary group* (``home``), identified by the minimum node id across its
groups, and primary groups are split into *blocks* of bounded weight. Two blocks that share any
group are compared once, in full, within a task. The task emits only a count and one spanning edge
per node, regardless of how many links it finds.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.runtime import Columns, map_groups, stored, materialize_with_metrics
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join

# Takes payloads and returns a function that computes the match matrix for two slices of them.
Comparer = Callable[[pa.Array], Callable[[slice, slice], np.ndarray]]

GROUPS_SCHEMA = "group long, node long, weight long"
LINKS_SCHEMA = "node long, links long, peer long"

# Up to this many blocks per primary group, comparing all pairs is cheaper than a second pass.
_FEW_BLOCKS = 8


def verified_links(
    groups: DataFrame,
    with_payloads: Callable[[DataFrame], DataFrame],
    comparer: Comparer,
    block_weight: int,
) -> DataFrame:
    """Compare each pair of nodes that share a group exactly once.

    ``groups`` follows ``GROUPS_SCHEMA``. ``with_payloads`` adds each ``node``'s ``payload`` and
    ``copies``, the number of rows it represents. The result has one row per node and tile in which
    it has links, with the number of ``links`` (including duplicates) and a connected ``peer``.
    """
    blocks = stored(
        _assign_blocks(_assign_primary_groups(groups), block_weight), "blocks"
    )
    return _compare_block_pairs(
        blocks, _candidate_block_pairs(groups, blocks), with_payloads, comparer
    )


def spanning_links(
    groups: DataFrame,
    with_payloads: Callable[[DataFrame], DataFrame],
    comparer: Comparer,
    block_weight: int,
) -> DataFrame:
    """Return links with the same components as ``verified_links``, but without meaningful counts.

    The blocks of an oversized primary group are first compared along a tree. Each large component
    found becomes a *resolved* primary group, whose members need no further comparison with each
    other. They are still compared with all other nodes in their groups, so no connection is missed,
    and a large cluster of near-duplicates takes linear time.
    """
    primary_groups = stored(_assign_primary_groups(groups), "homes")
    is_oversized = F.col("parts") > _FEW_BLOCKS
    blocks, metrics = materialize_with_metrics(
        _assign_blocks(primary_groups, block_weight),
        "blocks",
        crowded=F.count_if(is_oversized),
    )
    if not metrics["crowded"]:
        return _compare_block_pairs(
            blocks, _candidate_block_pairs(groups, blocks), with_payloads, comparer
        )

    tree_pairs = _tree_block_pairs(groups, blocks.where(is_oversized))
    initial_links = stored(
        _compare_block_pairs(blocks, tree_pairs, with_payloads, comparer), "first-links"
    )
    blocks = stored(
        _assign_blocks(
            _isolate_large_components(primary_groups, initial_links, block_weight),
            block_weight,
        ),
        "blocks",
    )
    return initial_links.union(
        _compare_block_pairs(
            blocks, _unresolved_block_pairs(groups, blocks), with_payloads, comparer
        )
    )


def _compare_block_pairs(
    blocks: DataFrame,
    pairs: DataFrame,
    with_payloads: Callable[[DataFrame], DataFrame],
    comparer: Comparer,
) -> DataFrame:
    """Find links (``LINKS_SCHEMA``) within each ``host`` block and between it and its ``guest``."""
    tile_nodes = blocks.join(_assign_tiles(pairs), "block").select(
        "node", "tile", "bundle", "guest"
    )
    tile_payloads = with_payloads(tile_nodes)

    def compare_tiles(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        compare = comparer(batch["payload"])
        node = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        is_guest = batch["guest"].to_numpy()
        bundle = batch["bundle"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        peer_idx = np.arange(len(batch))
        for start, end in pairwise(tile_offsets):
            guest_start = end - int(is_guest[start:end].sum())
            right_start = (
                start if bundle[start] == 0 else guest_start
            )  # Self-compare the host only once.
            matches = np.triu(
                compare(slice(start, guest_start), slice(right_start, end)),
                start - right_start + 1,
            )
            link_counts[start:guest_start] += matches @ copies[right_start:end]
            link_counts[right_start:end] += copies[start:guest_start] @ matches
            left, right = np.nonzero(matches)
            peer_idx[start:end] = start + _label_components(
                end - start, left, right + right_start - start
            )
        has_links = link_counts > 0
        yield {
            "node": node[has_links],
            "links": link_counts[has_links],
            "peer": node[peer_idx][has_links],
        }

    return map_groups(
        tile_payloads, ["tile", "guest", "node"], compare_tiles, LINKS_SCHEMA
    )


def _assign_primary_groups(groups: DataFrame) -> DataFrame:
    """Assign a primary group (``home``) to each node that shares a group with another node."""
    group_stats = groups.groupBy("group").agg(
        F.min("node").alias("home"), F.count("*").alias("size")
    )
    return (
        skew_join(groups, group_stats.where(F.col("size") > 1), ["group"])
        .groupBy("node", "weight")
        .agg(F.min("home").alias("home"))
    )


def _isolate_large_components(
    primary_groups: DataFrame, links: DataFrame, block_weight: int
) -> DataFrame:
    """Move each component heavier than a block to its own primary group, with a negative id."""
    components = primary_groups.join(
        connected_components(links.select("node", "peer")), "node", "left"
    )
    components = components.withColumn("class", -1 - F.coalesce("lowest", "node"))
    totals = components.groupBy("class").agg(F.sum("weight").alias("total"))
    large_components = totals.where(F.col("total") > block_weight)
    primary_group = F.nvl2("total", "class", "home").alias("home")
    return skew_join(components, large_components, ["class"], "left").select(
        "node", "weight", primary_group
    )


def _assign_blocks(primary_groups: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition primary groups; return each node's ``block`` and its expected block weight."""
    totals = primary_groups.groupBy("home").agg(F.sum("weight").alias("total"))
    num_parts = F.ceil(F.col("total") / block_weight)
    part = F.pmod(F.xxhash64("node"), num_parts)
    return skew_join(primary_groups, totals, ["home"]).select(
        "node",
        "home",
        part.alias("part"),
        num_parts.alias("parts"),
        F.xxhash64("home", part).alias("block"),
        F.ceil(F.col("total") / num_parts).alias("weight"),
    )


def _candidate_block_pairs(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the pairs of blocks that share a group."""
    group_blocks = _blocks_by_group(groups, blocks)
    return _join_block_pairs(group_blocks, group_blocks, ["group"])


def _unresolved_block_pairs(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Like ``_candidate_block_pairs``, but never generate pairs within a resolved primary group."""
    side, own_side = F.col("side"), F.col(
        "own"
    )  # All unresolved primary groups have side 0.
    group_blocks = _blocks_by_group(
        groups, blocks, F.least("home", F.lit(0)).alias("side")
    )
    sides = group_blocks.select("group", "side").distinct()
    blocks_by_side = group_blocks.withColumnRenamed("side", "own").join(sides, "group")
    return _join_block_pairs(
        blocks_by_side.where((side != own_side) | (own_side == 0)),
        group_blocks,
        ["group", "side"],
    )


def _tree_block_pairs(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and its parent in its primary group's binary tree.

    Root blocks that share a group are also paired.
    """
    tree_blocks = blocks.select("home", "part", _block_sort_key()).distinct()
    self_and_parent = F.explode(F.array("part", F.shiftright("part", 1)))
    tree_pairs = tree_blocks.withColumn("part", self_and_parent).join(
        tree_blocks.withColumnRenamed("host", "guest"), ["home", "part"]
    )
    root_pairs = _candidate_block_pairs(groups, blocks.where(F.col("part") == 0))
    ordered_pairs = tree_pairs.select(
        F.greatest("host", "guest"), F.least("host", "guest")
    )
    return root_pairs.union(ordered_pairs).distinct()


def _blocks_by_group(
    groups: DataFrame, blocks: DataFrame, *extra_cols: Column
) -> DataFrame:
    members = groups.select("group", "node").join(blocks, "node")
    return members.select("group", _block_sort_key(), *extra_cols).distinct()


def _block_sort_key() -> Column:
    """Return a struct that orders blocks by weight, so the heavier block of a pair is the host."""
    return F.struct("weight", "block").alias("host")


def _join_block_pairs(
    host_blocks: DataFrame, guest_blocks: DataFrame, on: list[str]
) -> DataFrame:
    return (
        host_blocks.join(guest_blocks.withColumnRenamed("host", "guest"), on)
        .where(F.col("host") >= F.col("guest"))
        .select("host", "guest")
        .distinct()
    )


def _assign_tiles(pairs: DataFrame) -> DataFrame:
    """Assign each block to its comparison tiles, as either the host or a guest.

    Guest blocks are batched into bundles of roughly the host's weight, to avoid replicating the
    host for every small block.
    """
    host_window = Window.partitionBy("host").orderBy(
        F.desc("guest")
    )  # The self-pair sorts first.
    is_self_pair = F.col("host") == F.col("guest")
    guest_weight = F.when(is_self_pair, 0).otherwise(F.col("guest.weight"))
    bundled = pairs.withColumn(
        "bundle",
        F.floor(
            (F.sum(guest_weight).over(host_window) - guest_weight)
            / F.col("host.weight")
        ),
    )
    is_bundle_start = F.col("bundle") != F.lag("bundle", 1, -1).over(host_window)
    tile_blocks = F.array(
        F.when(is_bundle_start, F.col("host.block")),
        F.when(~is_self_pair, F.col("guest.block")),
    )
    return (
        bundled.select(
            F.xxhash64("host", "bundle").alias("tile"),
            "bundle",
            tile_blocks.alias("seats"),
        )
        .select("tile", "bundle", F.posexplode("seats").alias("guest", "block"))
        .where(F.col("block").isNotNull())
    )


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def cluster_linked_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's ``content``, per-row ``n_links`` and its component's minimum ``first``.

    ``nodes`` has columns ``node``, ``content``, ``copies`` and ``first``. Exact duplicates count as
    linked to each other.
    """
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(links.select("node", "peer")), "node", "left")
        .withColumn("class", F.coalesce("lowest", "node"))
    )
    representatives = clustered.groupBy("class").agg(F.min("first").alias("first"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    node_stats = clustered.select("class", "content", n_links.alias("n_links"))
    return skew_join(node_stats, representatives, ["class"]).drop("class")
