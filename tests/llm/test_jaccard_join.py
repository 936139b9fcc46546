import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    sort_rows,
    expected_component_ids,
    edge_case_documents,
    prose,
)
from tillhouse.llm import jaccard_join, queries
from tillhouse.llm.jaccard_join import Forest, drop_near_duplicates, jaccard_classes


def brute_force_clusters(rows):
    """Return ``(doc_id, class_id, n_links)`` using exact pairwise Jaccard similarity."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    neighbors = []
    for a, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            b for shingle in shingles for b in inverted_index[shingle] if b != a
        )
        neighbors.append(
            [
                b
                for b, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[b]) - n)
            ]
        )
    ids = [doc_id for doc_id, _ in rows]
    return sort_rows(
        zip(ids, expected_component_ids(ids, neighbors), map(len, neighbors))
    )


def classes(df):
    return sort_rows(df.select("doc_id", "class_id", "n_links").collect())


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_depth_is_longest_prefix_meeting_target_recall():
    forest = Forest()
    assert (
        forest.recall_at(forest.depth)
        >= forest.recall
        > forest.recall_at(forest.depth + 1)
    )
    assert Forest(threshold=0.5).depth < forest.depth < Forest(recall=0.9).depth
    with pytest.raises(ValueError, match="can't reach"):
        Forest(trees=2).depth


def test_observed_recall_at_threshold_matches_estimate():
    forest = Forest(recall=0.9)
    texts = [prose(seed, 54) for seed in range(1500)]
    texts += [" ".join(text.split()[:44]) for text in texts]
    signatures = forest.sign(
        pa.record_batch({"id": texts, "text_hash": texts, "text": texts})
    )
    paths = np.frombuffer(b"".join(signatures["paths"].to_pylist()), ">u4")
    original_paths, truncated_paths = paths.reshape(2, 1500, forest.trees, -1)
    observed_recall = (original_paths == truncated_paths).all(axis=2).any(axis=1).mean()
    assert observed_recall == pytest.approx(forest.recall_at(forest.depth), abs=0.02)


def test_ascend_shortens_prefixes_only_in_sparse_trie_regions():
    sparse_paths = [(0, 1, 1, 1, 1, 1), (0, 1, 1, 1, 2, 2)]
    dense_paths = [(0, 2, 2, 2, i, 0) for i in (0, 1, 2, 3, 4, 4)]
    paths = [(0,) * 6, *sparse_paths, *dense_paths, (9,) * 6]
    columns = {"path": [np.array(p, ">u4").tobytes() for p in paths], "node": range(10)}
    assignments = Forest().ascend(pa.record_batch({**columns, "weight": [1] * 10}))
    groups = defaultdict(list)
    for group, node in zip(assignments["group"], assignments["node"].to_pylist()):
        groups[group].append(node)
    assert sorted(groups.values()) == [[0], [1, 2], [7, 8], [9]]


def test_skewed_groups_chains_and_threshold_pairs_match_brute_force(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_BYTES", 60_000)
    base_text = prose(1, 150)
    chain_words = prose(2, 400).split()
    texts = (
        [base_text] * 60
        + [base_text.upper()]
        + [apply_random_edits(base_text, i, 1 + i % 4) for i in range(200)]
    )
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [f"{prose(3, 60)} {prose(100 + i, 5 + i % 30)}" for i in range(120)]
    texts += [prose(4, 54), prose(4, 44), prose(5, 54), prose(5, 43)]
    rows = list(enumerate(texts))
    assert classes(jaccard_classes(documents(spark, rows))) == brute_force_clusters(
        rows
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_tables(spark, rows):
    assert classes(jaccard_classes(documents(spark, rows))) == brute_force_clusters(
        rows
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    a, b, c = (prose(seed, 80) for seed in range(3))
    rows = [
        (2, a),
        (2, a),
        (3, apply_random_edits(a, 0, 1)),
        (None, a),
        (None, b),
        (None, b),
        (2, c),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        [(2, a), (None, b), (2, c)]
    )


def test_deduplication_of_skewed_groups_matches_brute_force(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_BYTES", 20_000)
    words = prose(1, 200).split()

    def get_window(start):
        return " ".join(words[start : start + 100])

    # Three large clusters that are similar but unconnected, plus one text linking the first two.
    texts = [
        f"{get_window(start)} end{i}" for start in (0, 14, 28) for i in range(100)
    ] + [get_window(7)]
    texts += [apply_random_edits(get_window(0), i, 1 + i % 4) for i in range(60)] + [
        get_window(28)
    ] * 30
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    deduped_rows = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id").collect()
    )
    assert sort_rows(deduped_rows) == sort_rows(
        {(class_id,) for _, class_id, _ in brute_force_clusters(rows)}
    )


def test_deduplication_avoids_all_pairs_comparison_in_large_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_BYTES", 60_000)
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingForest(Forest):
        def comparer(self, texts):
            compare = Forest().comparer(texts)

            def count_and_compare(left, right):
                comparison_count.add(
                    (left.stop - left.start) * (right.stop - right.start)
                )
                return compare(left, right)

            return count_and_compare

    rows = [(i, f"{prose(1, 60)} end{i}") for i in range(3000)]
    deduped_df = drop_near_duplicates(documents(spark, rows), CountingForest())
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert len(rows) < comparison_count.value < 100 * len(rows)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert classes(
        queries.shingle_jaccard_join(spark, sample_dir)
    ) == brute_force_clusters(docs)
