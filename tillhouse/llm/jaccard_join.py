"""A Jaccard self-join on word shingles: a MinHash LSH forest, then exact verification.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree is a prefix trie of MinHash
labels, stored as rows sorted by path. Similar texts share long prefixes. The required prefix is
shortened until a pair at the threshold is found with the target recall, and shortened further where
the trie is sparse. Texts that share such a prefix in any tree are candidates for exact comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm import arrays
from tillhouse.llm.runtime import (
    Columns,
    map_batches,
    row_key,
    row_key_of,
    stored,
    select_texts,
    working_space,
)
from tillhouse.llm.tiles import (
    GROUPS_SCHEMA,
    cluster_linked_nodes,
    spanning_links,
    verified_links,
)
from tillhouse.operators.joins import skew_join

_SIGNATURE_SCHEMA = "id long, text_hash long, content binary, weight long, paths binary"
_LABEL_DTYPE = np.dtype(">u4")
# Target block size, and a per-text overhead that also caps the number of short texts in a block.
_BLOCK_BYTES, _BYTES_PER_TEXT = 2_000_000, 2000
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds a pair at ``threshold`` with probability at least ``recall``.

    Recall is higher for more similar pairs. A prefix is shortened by up to ``extra_levels`` more
    than the target recall requires, as long as at most ``sparse_texts`` texts share it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 24
    max_depth: int = 16
    extra_levels: int = 2
    sparse_texts: int = 4
    seed: int = 0

    def recall_at(self, depth: int) -> float:
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depth(self) -> int:
        """The longest prefix that reaches the target recall. Deeper labels needn't be computed."""
        for depth in range(self.max_depth, 0, -1):
            if self.recall_at(depth) >= self.recall:
                return depth
        raise ValueError(f"{self.trees} trees can't reach a recall of {self.recall}")

    def sign(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's content hash and per-tree paths (tree index, then MinHash labels)."""
        shingles, offsets = arrays.hash_shingles(batch["text"], self.shingle_words)
        hashes32 = (shingles >> 32).astype(np.uint32)
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=(self.trees, self.depth), dtype=np.uint32) | 1
        )
        paths = np.empty((len(batch), self.trees, 1 + self.depth), _LABEL_DTYPE)
        paths[:, :, 0] = np.arange(self.trees)
        for (tree, level), multiplier in np.ndenumerate(multipliers):
            paths[:, tree, 1 + level] = np.minimum.reduceat(
                hashes32 * multiplier, offsets[:-1]
            )
        return {
            "id": batch["id"],
            "text_hash": batch["text_hash"],
            "content": [
                xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
            ],
            "weight": np.diff(arrays.byte_view(batch["text"])[1]) + _BYTES_PER_TEXT,
            "paths": arrays.binary_array(
                paths, np.arange(len(batch) + 1) * paths[0].nbytes
            ),
        }

    def ascend(self, batch: pa.RecordBatch) -> Columns:
        """Assign a batch of sorted paths to candidate groups (trie nodes), dropping singletons.

        A node at either end of the batch may span other batches, so it is treated as dense.
        """
        paths = (
            arrays.byte_view(batch["path"])[0]
            .view(_LABEL_DTYPE)
            .reshape(len(batch), -1)
        )
        prefix = np.zeros(len(batch), np.uint64)
        prefixes = []
        for labels in paths.T:
            prefixes.append(prefix := arrays.mix64(prefix + labels + 1))

        def get_group_sizes(depth: int) -> np.ndarray:
            node = np.cumsum(np.append(False, np.diff(prefixes[depth]) != 0))
            return np.where(
                (node == 0) | (node == node[-1]), np.inf, np.bincount(node)[node]
            )

        group = prefixes[self.depth]
        size = get_group_sizes(self.depth)
        for depth in reversed(
            range(max(1, self.depth - self.extra_levels), self.depth)
        ):
            sparse = (parent_size := get_group_sizes(depth)) <= self.sparse_texts
            group = np.where(sparse, prefixes[depth], group)
            size = np.where(sparse, parent_size, size)
        return {
            "group": group.view(np.int64)[size > 1],
            "node": batch["node"].filter(size > 1),
            "weight": batch["weight"].filter(size > 1),
        }

    def comparer(self, texts: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        shingles, offsets = arrays.hash_shingles(texts, self.shingle_words)
        sets = [_unique_sorted(shingles[start:end]) for start, end in pairwise(offsets)]
        sizes = np.array([len(shingle_set) for shingle_set in sets])

        def meets_threshold(left: slice, right: slice) -> np.ndarray:
            overlap = _count_intersections(sets[left.start : right.stop], left, right)
            return (
                overlap / (sizes[left, None] + sizes[None, right] - overlap)
                >= self.threshold
            )

        return meets_threshold


def jaccard_classes(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingles meet the forest's Jaccard threshold.

    Returns one row per input row: its id, ``n_links`` (the number of other rows linked directly),
    ``class_id`` (the smallest id in its connected component) and ``kept`` (whether it is the
    component's first document, its representative).

    Texts are lowercased and split on whitespace. A text with too few words is a single shingle, so
    null, empty and blank texts are duplicates of each other. Rows that share an id are separate
    documents; ties are broken by text hash, and null ids sort last. Rows with the same id and text
    link to each other and get identical results.
    """
    clusters = _cluster_texts(
        select_texts(docs, id_col, text_col), forest, verified_links
    )
    return clusters.select(F.col("id").alias(id_col), "class_id", "n_links", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``jaccard_classes`` cluster, with all its columns.

    Links are not counted, which avoids all-pairs comparison in large groups of near-duplicates.
    """
    clusters = _cluster_texts(
        select_texts(docs, id_col, text_col), forest, spanning_links
    )
    representatives = clusters.where("kept").select(row_key())
    join_key = row_key_of(docs, id_col, text_col)
    rows = docs.select(join_key.alias("row_key"), F.struct("*").alias("row"))
    return (
        _deduplicate_by_row_key(rows, F.to_json("row"))
        .join(representatives, "row_key", "left_semi")
        .select("row.*")
    )


def _cluster_texts(
    texts: DataFrame, forest: Forest, find_links: Callable[..., DataFrame]
) -> DataFrame:
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), row_key())
    path_bytes = (1 + forest.depth) * _LABEL_DTYPE.itemsize
    paths = (
        F.substring("paths", 1 + tree * path_bytes, path_bytes)
        for tree in range(forest.trees)
    )

    with working_space(texts.sparkSession, "jaccard-classes") as persist_result:
        signatures = stored(
            map_batches(texts, forest.sign, _SIGNATURE_SCHEMA), "signed"
        )
        deduplicated = signatures.groupBy("content", "paths").agg(
            F.min(sort_key).alias("first"),
            F.max("weight").alias("weight"),
            F.count("*").alias("copies"),
        )
        nodes = stored(
            deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        tries = (
            nodes.select("node", "weight", F.explode(F.array(*paths)).alias("path"))
            .repartitionByRange("path", "node")
            .sortWithinPartitions("path", "node")
        )
        groups = stored(map_batches(tries, forest.ascend, GROUPS_SCHEMA), "groups")

        def join_texts(rows: DataFrame) -> DataFrame:
            candidates = rows.join(
                nodes.select("node", "copies", "first.row_key"), "node"
            )
            payloads = texts.select(row_key(), F.col("text").alias("payload"))
            return (
                _deduplicate_by_row_key(payloads, F.col("row_key"))
                .join(candidates, "row_key")
                .drop("row_key")
            )

        links = stored(
            find_links(groups, join_texts, forest.comparer, _BLOCK_BYTES), "links"
        )
        return persist_result(
            skew_join(
                signatures, cluster_linked_nodes(nodes, links), ["content"]
            ).select(
                "id",
                "text_hash",
                F.col("first.row_key.id").alias("class_id"),
                "n_links",
                (sort_key == F.col("first")).alias("kept"),
            )
        )


def _deduplicate_by_row_key(rows: DataFrame, tiebreaker: Column) -> DataFrame:
    """Keep one row per ``row_key``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(F.xxhash64(tiebreaker))
    )
    return (
        rows.withColumn("number", row_number).where(F.col("number") == 1).drop("number")
    )


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _count_intersections(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets as a matrix product.

    Only shingles that occur at least twice get a column, so self-intersections are undercounted.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_idx = arrays.parent_indices([len(s) for s in sets])[order]
    is_repeat = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~is_repeat[is_shared]) - 1

    left_rows = slice(left.stop - left.start)
    right_rows = slice(right.start - left.start, None)
    counts = np.zeros((left.stop - left.start, right.stop - right.start))
    n_columns = col_idx[-1] + 1 if len(col_idx) else 0
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        chunk = slice(*np.searchsorted(col_idx, (start, start + _SHINGLE_BATCH_SIZE)))
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_idx[chunk], col_idx[chunk] - start] = 1
        counts += incidence[left_rows] @ incidence[right_rows].T
    return counts
