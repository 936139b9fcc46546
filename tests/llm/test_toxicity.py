"""Tests for toxicity scoring. The insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    create_df,
    sort_rows,
    edge_case_documents,
    prose,
)
from tillhouse.llm import queries
from tillhouse.llm.toxicity.classifier import ToxicityClassifier
from tillhouse.llm.toxicity.label_model import LabelModel
from tillhouse.llm.toxicity.terms import TokenizedTexts
from tillhouse.llm.toxicity.voters import Voters


def scores(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return sort_rows(queries.toxicity_scores(spark, str(data_dir)).collect())


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_term_hits_use_longest_prefix_match():
    tokenized = TokenizedTexts.of(
        pa.array(["“IDIOT”,idiots scumble", "", "Scum—idiotic scum"])
    )
    hits = tokenized.hits(["idiot", "scum ", "idiotic "])
    assert list(zip(*hits.per_text_and_term())) == [(0, 0, 2), (2, 1, 2), (2, 2, 1)]


def test_burst_requires_hits_in_same_text_and_word_window():
    texts = ["a scum", "scum a a scum", "scum a scum", ""]
    hits = TokenizedTexts.of(pa.array(texts)).hits(["scum "])
    assert hits.burst(2, words=3).tolist() == [False, False, True, False]
    assert not hits.burst(9, words=100).any()


def test_only_matching_labeling_functions_vote_toxic():
    voters = Voters()
    abusive_votes, benign_votes = voters.votes(
        pa.array(["Shut up, you are such a stupid f**k", "Good morning"])
    )
    positive_voters = {
        name for name, vote in zip(voters.names, abusive_votes) if vote > 0
    }
    assert positive_voters == {
        "stupidity",
        "any_term",
        "name_calling",
        "dismissal",
        "masked_word",
    }
    assert benign_votes.max() == 0 and benign_votes.min() == -1


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.85, 0.8, 0.75, 0.6])
    y_true = np.where(rng.random(50_000) < 0.3, 1, -1)
    votes = y_true[:, None] * np.where(rng.random((len(y_true), 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    votes = votes[:, [0, 1, 2, 3, 4, 4, 4]]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.015)
    assert model.prior == pytest.approx(0.3, abs=0.015)
    assert (
        sorted(model.parents >= 4) == [False] * 5 + [True] * 2
        and (model.parents[:4] < 0).all()
    )
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (model_preds == (y_true > 0)).mean() > (
        majority_preds == (y_true > 0)
    ).mean() + 0.05


def test_weakly_supervised_classifier_generalizes_beyond_labeling_functions(spark):
    rows = [
        (i, prose(i, 80) + " stupid zorblat loser zorblat" * (i % 8 == 0))
        for i in range(400)
    ]
    classifier = ToxicityClassifier.fit(documents(spark, rows))
    assert classifier.weights[classifier.terms.index("zorblat ")] > 0
    texts = [
        f"{prose(1, 40)} pathetic moron",
        f"{prose(2, 5000)} garbage",
        prose(3, 40),
    ]
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score(F.col("text"))
    )
    assert [score > 0.5 for _, score in sorted(scored_df.collect())] == [
        True,
        False,
        False,
    ]


def test_detects_toxic_passage_in_long_benign_text(spark, tmp_path):
    rows = [
        (i, "pathetic stupid loser " * (i % 7 == 0) + prose(i, 60 + 2000 * (i % 2)))
        for i in range(200)
    ]
    labels = [(i, int(i % 7 == 0)) for i in range(200)]
    assert (
        sorted((row[0], row[3]) for row in scores(spark, tmp_path, rows, labels))
        == labels
    )


def test_scores_edge_case_rows_without_held_out_label_leakage(spark, tmp_path):
    rows = [
        (i, prose(i, 70) + f" grak{prose(i, 1)} grak{prose(-i, 1)}" * (i % 6 == 0))
        for i in range(300)
    ]
    labels = [(i, int(i % 6 == 0)) for i in range(300)] + [
        (None, 1),
        (1, None),
        (6, 1),
        (777, 1),
    ]
    result = scores(spark, tmp_path / "true", rows + edge_case_documents(), labels)
    expected = [(i, held_out(i), int(i % 6 == 0)) for i, _ in rows]
    expected += [(i, held_out(i), 0) for i, _ in edge_case_documents()]
    assert sort_rows(
        (i, is_held_out, predicted) for i, is_held_out, _, predicted in result
    ) == sort_rows(expected)
    assert all(0 <= score <= 1 for _, _, score, _ in result)

    flipped_labels = [
        (i, 1 - toxic if toxic is not None and held_out(i) else toxic)
        for i, toxic in labels
    ]
    flipped_result = scores(
        spark, tmp_path / "flipped", rows + edge_case_documents(), flipped_labels
    )
    assert [row[2] for row in flipped_result] == pytest.approx(
        [row[2] for row in result], abs=1e-6
    )


def test_handles_empty_tables(spark, tmp_path):
    assert scores(spark, tmp_path, [], []) == []


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, toxic, quality = np.array(
        held_out_df.select("predicted", "toxic", "quality").collect()
    ).T
    assert (predicted & toxic).sum() >= 0.98 * predicted.sum()
    # Exclude low-quality fragments from recall: some inherit a toxic label but contain no abuse.
    assert (predicted & toxic & quality).sum() >= 0.98 * (toxic & quality).sum()
    assert (predicted == toxic).mean() >= 0.99
