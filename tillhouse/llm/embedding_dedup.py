"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector keeps a short list of its nearest known neighbours. The lists are initialized
from random-hyperplane LSH cells, then refined iteratively by comparing each vector's neighbours
with each other. A list whose entries all meet the threshold is saturated, and its capacity doubles.
Vectors that overflow the maximum capacity are compared exactly, in tiles, with all other
overflowing vectors in the same cell or neighbourhood, so list capacity never limits the links. A
recall audit against brute force decides whether to continue. Convergence and recall are measured
separately for overflowing vectors and the rest, so one large cluster can't mask missing links
elsewhere. When links are too rare to estimate recall from a sample, the audit adds probes:
synthetic neighbours at the threshold that should hash to the same cells.
"""

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.runtime import (
    Columns,
    bounded_sample,
    map_batches,
    map_groups,
    map_partitions,
    stored,
    materialize_with_metrics,
    working_space,
)
from tillhouse.llm.tiles import cluster_linked_nodes, verified_links
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import top_per_group

_NEIGHBOUR_SCHEMA = "node long, other long, cosine double"
_TILE_VECTORS = 1000
_AUDIT_BYTES = 1 << 18
_MIN_TABLES = 8
_NUM_PROBES = 1000


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Neighbour lists grow from ``neighbours`` to ``max_neighbours`` entries.

    Each attempt seeds the lists from ``tables`` LSH tables with cells of about ``cell_size`` and
    iterates until the fraction of new links falls to ``settled``. If recall on ``audit_vectors``
    sampled vectors is below ``recall``, another attempt runs with twice as many tables. Both
    criteria must hold for overflowing and non-overflowing vectors separately. By default,
    ``tables`` is derived from the threshold, the target recall and the number of vectors.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 32
    tables: int | None = None
    cell_size: int = 128
    settled: float = 0.002
    max_iterations: int = 12
    recall: float = 0.98
    audit_vectors: int = 1000
    max_attempts: int = 4
    seed: int = 0

    def comparer(self, vectors: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        normalized = to_normalized_matrix(vectors)
        return (
            lambda left, right: normalized[left] @ normalized[right].T >= self.threshold
        )

    def first_tables(self, bits: int) -> int:
        """Return how many tables of ``bits`` hyperplanes a pair at the threshold needs to collide.

        Uses only a quarter of the miss rate ``recall`` allows, since splitting cells adds misses.
        """
        if self.tables is not None:
            return self.tables
        collision_prob = (
            1 - math.acos(min(max(self.threshold, 0), 1)) / math.pi
        ) ** bits
        if collision_prob == 1:
            return _MIN_TABLES
        miss_rate = max((1 - self.recall) / 4, 1e-9)
        return max(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), _MIN_TABLES
        )


def embedding_components(
    vectors: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components by cosine similarity.

    Similarity is computed in double precision, and no pair below the threshold is linked.

    Returns one row per input row: its id, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the smallest id in its component), ``kept`` (whether that is its own id) and
    the run's ``audited_recall``, the minimum over all parts of the audit. Warns if recall is still
    below the target after the last attempt. Recall is null if there was nothing to measure: the
    audit compared all distinct vectors and found no links.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows with a duplicate id are separate vectors. A null
    id is used as the component id only if the component has no other id.
    """
    is_float32 = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    content_hash = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        F.when(is_valid, content_hash).alias("content"),
    )
    deduplicated = (
        rows.where(F.col("content").isNotNull())
        .groupBy("content", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    component = F.coalesce("first", "id")
    with working_space(vectors.sparkSession, "embedding-components") as persist_result:
        nodes = stored(
            deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        links, recall = _search_neighbours(nodes, config)
        return persist_result(
            skew_join(
                rows, cluster_linked_nodes(nodes, links), ["content"], "left"
            ).select(
                F.col("id").alias(id_col),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"),
                F.lit(recall).cast("double").alias("audited_recall"),
            )
        )


def to_normalized_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Return the vectors as L2-normalized, zero-padded matrix rows."""
    lengths = arrays.list_lengths(vectors)
    rows = np.zeros((len(vectors), max(lengths.max(), width)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(
        axis=1, keepdims=True
    )  # Rescale first so squaring can't overflow.
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _search_neighbours(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    bits = math.ceil(math.log2(max(nodes.count() / config.cell_size, 1)))
    neighbours, cells = None, []
    for attempt in range(config.max_attempts):
        cells.append(stored(_cells(nodes, config, bits, attempt), "cells"))
        neighbours, _ = _refine_neighbour_lists(
            neighbours, _split_oversized_cells(cells[-1], config), nodes, config
        )
        for _ in range(config.max_iterations):
            neighbours, update_rate = _refine_neighbour_lists(
                neighbours, _build_neighbourhoods(neighbours, config), nodes, config
            )
            if update_rate <= config.settled:
                break
        links = stored(
            _links(neighbours, reduce(DataFrame.union, cells), nodes, config), "links"
        )
        recall = _estimate_recall(nodes, neighbours, links, cells, bits, config)
        if recall is None or recall >= config.recall:
            return links, recall
    warnings.warn(
        f"The audited recall is {recall:.3f}, not {config.recall}", stacklevel=3
    )
    return links, recall


def _cells(
    nodes: DataFrame, config: NNDescentConfig, bits: int, attempt: int
) -> DataFrame:
    """Assign each vector one ``group`` per LSH table, keyed by dimension and hyperplane signs."""
    num_tables = config.first_tables(bits) << attempt

    def hash_into_cells(batch: pa.RecordBatch) -> Columns:
        normalized = to_normalized_matrix(batch["vector"])
        lengths = arrays.list_lengths(batch["vector"])
        rng = np.random.default_rng([config.seed, attempt])
        salts = rng.integers(1 << 63, size=num_tables, dtype=np.uint64)
        planes = np.hsplit(
            rng.standard_normal((normalized.shape[1], num_tables * bits)), num_tables
        )
        bit_weights = 1 << np.arange(bits, dtype=np.uint64)
        signature = np.column_stack(
            [(normalized @ table > 0) @ bit_weights for table in planes]
        )
        cell = arrays.mix64(salts + lengths.astype(np.uint64)[:, None]) + signature
        node = batch["node"].to_numpy()
        return {"group": cell.view(np.int64).ravel(), "node": node.repeat(num_tables)}

    return map_batches(
        nodes.select("node", "vector"), hash_into_cells, "group long, node long"
    )


def _split_oversized_cells(cells: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Salt oversized cells to split them into groups of bounded size."""
    salt = F.pmod(F.xxhash64("group", "node"), F.col("parts"))
    return skew_join(cells, _count_cell_splits(cells, config), ["group"]).select(
        F.xxhash64("group", salt).alias("group"), "node", F.lit(True).alias("new")
    )


def _count_cell_splits(cells: DataFrame, config: NNDescentConfig) -> DataFrame:
    return cells.groupBy("group").agg(
        F.ceil(F.count("*") / (2 * config.cell_size)).alias("parts")
    )


def _build_neighbourhoods(neighbours: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build a ``group`` per vector: itself, its neighbours and its nearest reverse neighbours."""
    order = [F.desc("cosine"), "node"]
    reverse_edges = top_per_group(
        neighbours, ["other"], order, config.max_neighbours, "rank"
    )
    self_edges = reverse_edges.where(F.col("rank") == 1).select(
        "other", "other", F.lit(False)
    )
    edges = neighbours.select("node", "other", "new").union(
        reverse_edges.select("other", "node", "new")
    )
    return edges.union(self_edges).toDF("group", "node", "new")


def _refine_neighbour_lists(
    neighbours: DataFrame | None,
    groups: DataFrame,
    nodes: DataFrame,
    config: NNDescentConfig,
) -> tuple[DataFrame, float]:
    """Run a local join in each group and return the updated lists and the fraction of new links.

    The fraction is computed separately for overflowing and other lists, and the larger is returned.
    """
    members = nodes.select("node", "vector")
    if neighbours is None:
        members = members.withColumns({"worst": F.lit(-2.0), "overflows": F.lit(False)})
    else:
        state = neighbours.groupBy("node", "overflows").agg(
            _min_cosine_if_full().alias("worst")
        )
        members = members.join(state, "node", "left").fillna(
            {"worst": -2.0, "overflows": False}
        )

    def join_locally(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        yield _propose_neighbours(batch, offsets, config)

    joined = skew_join(groups, members, ["node"])
    candidates = map_groups(
        joined, ["group", "node", "new"], join_locally, _NEIGHBOUR_SCHEMA
    )
    candidates = candidates.withColumn("new", F.lit(True))
    if neighbours is not None:
        candidates = candidates.union(
            neighbours.select("node", "other", "cosine", F.lit(False))
        )

    is_link = F.col("cosine") >= config.threshold
    link_filters = {
        "dense": is_link & F.col("overflows"),
        "sparse": is_link & ~F.col("overflows"),
    }
    update_rates = {
        name: F.try_divide(F.count_if(condition & F.col("new")), F.count_if(condition))
        for name, condition in link_filters.items()
    }
    neighbours, metrics = materialize_with_metrics(
        _select_top_neighbours(candidates, config), "lists", **update_rates
    )
    return neighbours, max(metrics[name] or 0 for name in link_filters)


def _min_cosine_if_full() -> Column:
    return F.when(F.count("*") >= F.max("capacity"), F.min("cosine"))


def _select_top_neighbours(candidates: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Keep each vector's top neighbours, doubling a saturated ``capacity`` up to the maximum."""
    deduplicated = candidates.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.bool_and("new").alias("new")
    )
    order = [F.desc("cosine"), "other"]
    ranked = top_per_group(deduplicated, ["node"], order, config.max_neighbours, "rank")
    link_count = F.count_if(F.col("cosine") >= config.threshold).over(
        Window.partitionBy("node")
    )
    doublings = F.greatest(
        F.ceil(F.log2((link_count + 1) / config.neighbours)), F.lit(0)
    )
    capacity = F.least(
        config.neighbours * F.pow(2, doublings), F.lit(config.max_neighbours)
    )
    with_capacity = ranked.withColumns(
        {"capacity": capacity, "overflows": link_count >= config.max_neighbours}
    )
    return with_capacity.where(F.col("rank") <= F.col("capacity")).drop("rank")


def _propose_neighbours(
    batch: pa.RecordBatch, offsets: np.ndarray, config: NNDescentConfig
) -> Columns:
    """Return the candidates within each group that would improve a member's neighbour list."""
    normalized = to_normalized_matrix(batch["vector"])
    node, is_new, min_cosine, overflows = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "new", "worst", "overflows")
    )
    is_last_occurrence = np.append(
        node[1:] != node[:-1], True
    )  # Mutual neighbours appear twice.
    is_last_occurrence[offsets[1:] - 1] = True
    candidates = []
    for start, end in pairwise(offsets):
        indices = start + np.flatnonzero(is_last_occurrence[start:end])
        cosine = normalized[indices] @ normalized[indices].T
        # Skip pairs where both are old (already compared) or both overflow (compared in tiles).
        cosine[
            ~(is_new[indices, None] | is_new[indices])
            | (overflows[indices, None] & overflows[indices])
        ] = -2
        np.fill_diagonal(cosine, -2)
        nearest = np.argsort(-cosine, axis=1)[:, : config.max_neighbours]
        top_cosines = np.take_along_axis(cosine, nearest, axis=1)
        is_eligible = (top_cosines >= config.threshold) | (
            np.arange(top_cosines.shape[1]) < config.neighbours
        )
        row, rank = np.nonzero(is_eligible & (top_cosines > min_cosine[indices, None]))
        candidates.append(
            (
                node[indices[row]],
                node[indices[nearest[row, rank]]],
                top_cosines[row, rank],
            )
        )
    return dict(zip(("node", "other", "cosine"), map(np.concatenate, zip(*candidates))))


def _links(
    neighbours: DataFrame, cells: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return links from the neighbour lists, counting those among overflowing vectors in tiles."""
    edges = neighbours.where(F.col("cosine") >= config.threshold).select(
        "node", "other"
    )
    edges = edges.union(edges.select("other", "node")).distinct()
    dense = neighbours.where("overflows").select("node", "overflows").distinct()
    endpoints = nodes.select("node", "copies").join(dense, "node", "left").fillna(False)
    neighbour_links = (
        skew_join(edges, endpoints.toDF("other", "links", "other_overflows"), ["other"])
        .join(dense, "node", "left")
        .where(F.col("overflows").isNull() | ~F.col("other_overflows"))
        .select("node", "links", F.col("other").alias("peer"))
    )
    neighbourhoods = edges.union(dense.select("node", "node")).toDF("group", "node")
    groups = (
        neighbourhoods.union(cells)
        .join(dense, "node", "left_semi")
        .withColumn("weight", F.lit(1))
    )
    payloads = nodes.select("node", "copies", F.col("vector").alias("payload"))
    with_vectors = partial(payloads.join, on="node")
    tile_links = verified_links(
        stored(groups, "dense"), with_vectors, config.comparer, _TILE_VECTORS
    )
    return neighbour_links.union(tile_links)


def _estimate_recall(
    nodes: DataFrame,
    neighbours: DataFrame,
    links: DataFrame,
    cells: list[DataFrame],
    bits: int,
    config: NNDescentConfig,
) -> float | None:
    """Return the minimum recall across overflowing vectors, the rest and, if needed, probes."""
    overflowing = neighbours.where("overflows").select("node").distinct()
    dense, sparse = (
        nodes.join(overflowing, "node", how) for how in ("left_semi", "left_anti")
    )
    dense_recall, _ = _sample_recall(
        _sample_vectors(dense, config), nodes, links, config
    )
    sample = _sample_vectors(sparse, config)
    sparse_recall, linked_count = _sample_recall(sample, nodes, links, config)
    recalls = [dense_recall, sparse_recall]
    # Rule of three: zero misses in n vectors only bounds the miss rate at 3/n (95% confidence).
    if linked_count * (1 - config.recall) < 3 and len(sample) < sparse.count():
        recalls.append(_estimate_probe_recall(sparse, cells, bits, config))
    return min((recall for recall in recalls if recall is not None), default=None)


def _estimate_probe_recall(
    nodes: DataFrame, cells: list[DataFrame], bits: int, config: NNDescentConfig
) -> float:
    """Return the fraction of sampled vectors that share a cell with their probe at the threshold.

    This is conservative: such links are the hardest to find, and NN-descent refinement is ignored.
    """
    sample = (
        bounded_sample(nodes, _NUM_PROBES, "content").select("node", "vector").toArrow()
    )
    probe_vectors = _make_probe_vectors(sample["vector"].combine_chunks(), config)
    probes = nodes.sparkSession.createDataFrame(
        sample.set_column(1, "vector", probe_vectors)
    )
    probe_cells = (
        _cells(probes, config, bits, attempt) for attempt in range(len(cells))
    )
    all_cells = reduce(DataFrame.union, cells)
    collisions = all_cells.join(
        F.broadcast(reduce(DataFrame.union, probe_cells)), ["group", "node"]
    )
    in_same_split = (
        F.pmod(F.xxhash64("group", "node", F.lit("probe")), F.col("parts")) == 0
    )
    hits = (
        _count_cell_splits(all_cells, config)
        .join(F.broadcast(collisions), "group")
        .where(in_same_split)
    )
    return hits.select("node").distinct().count() / len(sample)


def _make_probe_vectors(vectors: pa.Array, config: NNDescentConfig) -> pa.Array:
    """Generate a random probe for each vector, with cosine similarity equal to the threshold."""
    normalized = to_normalized_matrix(vectors)
    lengths = arrays.list_lengths(vectors)
    dim_mask = np.arange(normalized.shape[1]) < lengths[:, None]
    rng = np.random.default_rng(
        [config.seed, config.max_attempts]
    )  # No hyperplanes use this seed.
    orthogonal = rng.standard_normal(normalized.shape) * dim_mask
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    probes = (
        config.threshold * normalized
        + math.sqrt(max(1 - config.threshold**2, 0)) * orthogonal
    )
    return arrays.list_array(probes[dim_mask], lengths)


def _sample_vectors(nodes: DataFrame, config: NNDescentConfig) -> pa.Table:
    sample = bounded_sample(nodes, config.audit_vectors, "content")
    return sample.select("node", "vector").toArrow()


def _sample_recall(
    sample: pa.Table, nodes: DataFrame, links: DataFrame, config: NNDescentConfig
) -> tuple[float | None, int]:
    """Return the mean recall of the sampled vectors and how many of them have true links."""
    if not len(sample):
        return None, 0
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        sample.combine_chunks().to_batches()[0]
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        queries = broadcast_sample.value
        true_counts = np.zeros(len(broadcast_sample.value), np.int64)
        query_matrix = to_normalized_matrix(queries["vector"])
        lengths = arrays.list_lengths(queries["vector"])
        for batch in batches:
            batch_matrix = to_normalized_matrix(batch["vector"], query_matrix.shape[1])[
                :, : query_matrix.shape[1]
            ]
            is_link = query_matrix @ batch_matrix.T >= config.threshold
            is_link &= lengths[:, None] == arrays.list_lengths(batch["vector"])
            is_link &= queries["node"].to_numpy()[:, None] != batch["node"].to_numpy()
            true_counts += is_link @ batch["copies"].to_numpy()
        yield {
            "node": queries["node"].filter(true_counts > 0),
            "true_links": true_counts[true_counts > 0],
        }

    all_vectors = nodes.select("node", "vector", "copies")
    ground_truth = map_partitions(
        all_vectors, count_true_links, "node long, true_links long", _AUDIT_BYTES
    )
    counts = ground_truth.unionByName(
        links.select("node", "links"), allowMissingColumns=True
    ).fillna(0)
    recall = F.try_divide(F.sum("links"), F.sum("true_links")).alias("share")
    return tuple(
        counts.groupBy("node").agg(recall).agg(F.avg("share"), F.count("share")).first()
    )
