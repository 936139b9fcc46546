import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, sort_rows, expected_component_ids
from tillhouse.llm import embedding_dedup, queries
from tillhouse.llm.embedding_dedup import NNDescentConfig, embedding_components


def embeddings(spark, rows):
    return create_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    is_linked = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    adjacency = [np.flatnonzero(row).tolist() for row in is_linked]
    ids = list(range(len(vectors)))
    return [
        (i, len(adjacency[i]), min_id, i == min_id)
        for i, min_id in enumerate(expected_component_ids(ids, adjacency))
    ]


def found(spark, vectors, config=NNDescentConfig()):
    return sorted(
        embedding_components(
            embeddings(spark, enumerate(vectors.tolist())), config
        ).collect()
    )


def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_TILE_VECTORS", 50)
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((300, 32)))
    nearby_centroid = make_vectors_at_cosine(base_vectors[:1], 0.93, rng)
    angles = np.arange(12)[:, None] * 0.3
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[[0] * 150], 0.999, rng),
            make_vectors_at_cosine(nearby_centroid[[0] * 60], 0.999, rng),
            make_vectors_at_cosine(base_vectors[[1] * 20], 0.99, rng),
            base_vectors[[0] * 30 + [2] * 3] * 2,
            make_vectors_at_cosine(base_vectors[10:20], 0.900001, rng),
            make_vectors_at_cosine(base_vectors[20:30], 0.899999, rng),
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        ]
    )
    assert [row[:4] for row in found(spark, vectors)] == brute_force_clusters(vectors)


def test_nn_descent_recovers_lsh_misses_and_audit_measures_recall(spark):
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((900, 6)))
    true_degrees = np.array(
        [degree for _, degree, _, _ in brute_force_clusters(vectors)]
    )

    def measure_recall(**options):
        rows = found(
            spark,
            vectors,
            NNDescentConfig(tables=2, cell_size=16, settled=0.02, **options),
        )
        degrees = np.array([row.n_links for row in rows])
        assert (degrees <= true_degrees).all()
        assert rows[0].audited_recall == pytest.approx(
            (degrees[true_degrees > 0] / true_degrees[true_degrees > 0]).mean()
        )
        return rows[0].audited_recall

    with pytest.warns(UserWarning, match="audited recall"):
        assert measure_recall(max_iterations=0, max_attempts=1) < 0.7
    assert measure_recall(max_attempts=1) >= 0.98
    assert measure_recall(max_iterations=0, recall=0.85) >= 0.85


def make_pairs_and_large_cluster():
    """Return 100 isolated pairs just above the threshold, then 3,000 distinct near duplicates of one vector."""
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((101, 64)))
    cluster = make_vectors_at_cosine(base_vectors[[100] * 3000], 0.999, rng)
    return np.concatenate(
        [
            base_vectors[:100],
            make_vectors_at_cosine(base_vectors[:100], 0.905, rng),
            cluster,
        ]
    )


def test_large_cluster_does_not_reduce_recall_of_isolated_pairs(spark):
    rows = found(spark, make_pairs_and_large_cluster(), NNDescentConfig(cell_size=2))
    assert sum(row.n_links for row in rows[:100]) >= 98
    assert {row.n_links for row in rows[200:]} == {2999}


def test_large_cluster_does_not_inflate_audited_recall(spark):
    with pytest.warns(UserWarning, match="audited recall"):
        config = NNDescentConfig(
            tables=4, cell_size=32, max_iterations=0, max_attempts=1
        )
        rows = found(spark, make_pairs_and_large_cluster(), config)
    assert rows[0].audited_recall == pytest.approx(
        np.mean([row.n_links for row in rows[:200]])
    )


def test_large_cluster_does_not_dilute_refinement_gain(spark):
    nodes_df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [1.0, 0.1])], ["node", "vector"]
    )
    groups_df = spark.createDataFrame(
        [(0, 0, True), (0, 1, True)], ["group", "node", "new"]
    )
    clique_edges = [
        (a, b, 0.99, 32, True) for a in range(2, 35) for b in range(2, 35) if a != b
    ]
    neighbours_df = spark.createDataFrame(
        clique_edges, ["node", "other", "cosine", "capacity", "overflows"]
    )
    assert (
        embedding_dedup._refine_neighbour_lists(
            neighbours_df, groups_df, nodes_df, NNDescentConfig()
        )[1]
        == 1
    )


@pytest.mark.parametrize("threshold", [0.8, 0.9, 1.0])
def test_lsh_meets_target_recall_at_threshold_for_all_hash_widths(threshold):
    config = NNDescentConfig(threshold=threshold)
    for bits in range(31):
        miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        assert 1 - miss_probability ** config.first_tables(bits) >= config.recall


def test_search_retries_when_links_are_too_sparse_for_audit_sample(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((4000, 64)))
    vectors = np.concatenate(
        [make_vectors_at_cosine(base_vectors[:50], 0.91, rng), base_vectors]
    )
    options = {"tables": 2, "cell_size": 16, "max_iterations": 0, "audit_vectors": 5}

    rows = found(spark, vectors, NNDescentConfig(**options))
    assert sum(row.n_links for row in rows[:50]) >= 49
    with pytest.warns(UserWarning, match="audited recall"):
        rows = found(spark, vectors, NNDescentConfig(**options, max_attempts=1))
    assert 0.3 < rows[0].audited_recall < 0.6


def test_audited_recall_is_null_when_no_links_exist(spark):
    result = embedding_components(embeddings(spark, enumerate(np.eye(5).tolist())))
    assert {(row.n_links, row.audited_recall) for row in result.collect()} == {
        (0, None)
    }
    assert dict(result.dtypes)["audited_recall"] == "double"


def test_probes_have_threshold_similarity_and_preserve_dimensions():
    vectors = pa.array([[3.0, 4.0], [1e200, 0.0, -1e199], [-2.0]])
    probes = embedding_dedup._make_probe_vectors(vectors, NNDescentConfig())
    assert [len(probe) for probe in probes] == [2, 3, 1]
    cosines = (
        embedding_dedup.to_normalized_matrix(vectors)
        * embedding_dedup.to_normalized_matrix(probes)
    ).sum(axis=1)
    assert cosines == pytest.approx([0.9, 0.9, 1])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e200, 1e199]),
        (2, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [-1.0, 0.0]), (2, [0.0, 1e-200])]
    expected = [(10 + i, 0, 10 + i, True) for i in range(12)]
    expected += [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 0, 2, True)]
    expected += [(None, 0, None, True), (2, 0, 2, True)]
    result = embedding_components(embeddings(spark, rows)).drop("audited_recall")
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_handles_empty_table(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    result = queries.embedding_near_duplicates(spark, sample_dir).collect()
    assert sorted(row[:4] for row in result) == brute_force_clusters(
        np.array([r.embedding for r in rows])
    )
