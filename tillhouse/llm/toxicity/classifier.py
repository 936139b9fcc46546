"""A linear toxicity classifier, trained on the posterior labels of a weak-supervision label model.

1. If labels are available, terms that indicate toxicity are mined as additional lexicon voters.
2. All voters are applied to the whole corpus, and the label model is fitted to the vote pattern
   counts.
3. A sample of the corpus is labelled with the model's posterior. Logistic regression on term rates
   is trained on that sample, and can also learn terms that are not in any voter's lexicon.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.fitting import Adam, sigmoid
from tillhouse.llm.runtime import (
    Columns,
    bounded_sample,
    map_batches,
    or_empty,
    ship_package,
    sliced,
    stored,
    select_texts,
)
from tillhouse.llm.toxicity.label_model import LabelModel
from tillhouse.llm.toxicity.terms import TokenizedTexts, select_discriminative_terms
from tillhouse.llm.toxicity.voters import BURSTS, Voters
from tillhouse.sources.scratch import scratch_scope

# A sparse matrix in coordinate (COO) format: row indices, column indices and values.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

_SHARED_FEATURES = 2 + len(BURSTS)
_MINHASH_COUNT = 4


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression with ``weights`` for each term's rate, the shared features and the bias.

    The shared features cover all voter terms: their combined rate, that rate excluding one hit,
    and burst indicators.
    """

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        *,
        voters: Voters = Voters(),
        max_labelled: int = 10_000,
        max_training: int = 10_000,
        max_terms: int = 5000,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> Self:
        """Fit on a corpus and, optionally, binary (0 or 1) ``labels`` for some of its ids.

        Terms are mined from at most ``max_labelled`` labelled texts, and the classifier is fitted
        on at most ``max_training`` texts; each step adds at most ``max_terms`` terms. The label
        model uses every document. Labels with a null id or value are ignored, and duplicates are
        averaged. An empty or entirely non-toxic corpus yields a classifier that flags nothing.
        """
        texts = select_texts(docs, id_col, text_col)
        with scratch_scope(docs.sparkSession):
            keys = stored(texts.select("id", "text_hash").distinct(), "keys")
            label_model_input = texts.select(
                "text", F.lit(None).cast("double").alias("toxic")
            )
            if labels is not None:
                doc_labels = labels.select(
                    F.col(id_col).cast("long"), F.col(label_col).cast("double")
                )
                text_labels = keys.join(doc_labels.toDF("id", "toxic").dropna(), "id")
                text_labels = text_labels.groupBy("text_hash").agg(
                    F.avg("toxic").alias("toxic")
                )
                labelled = _deduplicated_sample(texts, text_labels, max_labelled)
                voters = voters.with_mined(
                    select_discriminative_terms(labelled, max_terms)
                )
                label_model_input = label_model_input.union(
                    labelled.select("text", F.round("toxic"))
                )
            label_model = _fit_label_model(label_model_input, voters)

            sample = _deduplicated_sample(
                texts, keys.select("text_hash").distinct(), max_training
            )
            sample = stored(
                _assign_weak_labels(sample, voters, label_model), "weak-labels"
            )
            mined_terms = select_discriminative_terms(sample, max_terms)
            voter_terms = tuple(voters.terms)
            terms = [
                *voter_terms,
                *(term for term in mined_terms if not term.startswith(voter_terms)),
            ]
            # The negative initial bias assumes that most texts are clean.
            initial_weights = np.append(np.zeros(len(terms) + _SHARED_FEATURES), -2.0)
            return cls(voters, label_model, terms, initial_weights)._trained(sample)

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Nulls are scored as empty text."""
        ship_package(SparkSession.active())

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = [
                _margins(self._features(chunk), self.weights) for chunk in sliced(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins])))

        return toxicity(or_empty(text))

    def _features(self, texts: pa.Array) -> SparseEntries:
        tokenized = TokenizedTexts.of(texts)
        hits = tokenized.hits(self.terms)
        text_idx, term_idx, counts = hits.per_text_and_term()
        voter_hits = hits.where(hits.term < len(self.voters.terms))
        shared_features = [
            np.log1p(voter_hits.per_text() * tokenized.rate_of_hit),
            np.log1p(np.maximum(voter_hits.per_text() - 1, 0) * tokenized.rate_of_hit),
            *(voter_hits.burst(*burst) for burst in BURSTS.values()),
            np.ones(len(texts)),
        ]
        feature_idx, row_idx = np.indices((len(shared_features), len(texts))).reshape(
            2, -1
        )
        return (
            np.concatenate((text_idx, row_idx)),
            np.concatenate((term_idx, len(self.terms) + feature_idx)),
            np.concatenate(
                (np.log1p(counts * tokenized.rate_of_hit[text_idx]), *shared_features)
            ),
        )

    def _trained(self, sample: DataFrame, steps: int = 600, ridge: float = 0.3) -> Self:
        def extract_features(batch: pa.RecordBatch) -> Columns:
            row, column, value = self._features(batch["text"])
            order = np.argsort(row, kind="stable")
            lengths = np.bincount(row)
            return {
                "toxic": batch["toxic"],
                "columns": arrays.list_array(column[order], lengths),
                "values": arrays.list_array(value[order], lengths),
            }

        schema = "toxic double, columns array<long>, values array<double>"
        feature_table = map_batches(sample, extract_features, schema).toArrow()
        labels, columns, values = (
            column.combine_chunks() for column in feature_table.columns
        )
        row = arrays.parent_indices(arrays.list_lengths(columns))
        column = columns.flatten().to_numpy()
        value = values.flatten().to_numpy()

        weights = self.weights.copy()
        penalty = np.repeat(
            [ridge, ridge / 30, 0], [len(self.terms), _SHARED_FEATURES, 1]
        )
        optimizer = Adam({"weights": weights})
        for step in range(steps):
            error = sigmoid(_margins((row, column, value), weights)) - labels.to_numpy()
            gradient = (
                np.bincount(column, error[row] * value, len(weights))
                + penalty * weights
            )
            optimizer.step({"weights": gradient}, rate=0.3 * (1 - step / steps))
        return replace(self, weights=weights)


def _margins(features: SparseEntries, weights: np.ndarray) -> np.ndarray:
    row, column, value = features
    return np.bincount(row, weights[column] * value)


def _deduplicated_sample(
    texts: DataFrame, candidates: DataFrame, max_size: int
) -> DataFrame:
    """Sample the texts of at most ``max_size`` ``candidates`` and remove near-duplicates.

    Without deduplication, every rare word in a heavily duplicated toxic text would look abusive.
    """
    sampled_keys = F.broadcast(bounded_sample(candidates, max_size, "text_hash"))
    sample = stored(
        texts.drop("id").join(sampled_keys, "text_hash").distinct(), "sample"
    )
    representatives = (
        map_batches(sample, _compute_minhashes, "text_hash long, mark long")
        .groupBy("mark")
        .agg(F.min("text_hash").alias("text_hash"))
        .groupBy("text_hash")
        .count()
        .where(F.col("count") == _MINHASH_COUNT)
    )
    return sample.join(
        F.broadcast(stored(representatives, "firsts")), "text_hash", "left_semi"
    )


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    shingles, offsets = arrays.hash_shingles(batch["text"], width=5)
    minhashes = [
        np.minimum.reduceat(arrays.mix64(shingles + i), offsets[:-1])
        for i in range(_MINHASH_COUNT)
    ]
    return {
        "text_hash": np.tile(batch["text_hash"].to_numpy(), _MINHASH_COUNT),
        "mark": np.concatenate(minhashes).view(np.int64),
    }


def _fit_label_model(texts: DataFrame, voters: Voters) -> LabelModel:
    """Fit the label model on vote pattern counts collected to the driver.

    The number of patterns depends on the voters, not on the corpus size.
    """

    def compute_vote_patterns(batch: pa.RecordBatch) -> Columns:
        votes = voters.votes(batch["text"])
        patterns = arrays.binary_array(
            votes, np.arange(len(batch) + 1) * votes.shape[1]
        )
        return {"votes": patterns, "toxic": batch["toxic"]}

    vote_patterns = map_batches(
        texts, compute_vote_patterns, "votes binary, toxic double"
    )
    rows = sorted(vote_patterns.groupBy("votes", "toxic").count().collect(), key=repr)
    votes = np.frombuffer(b"".join(row.votes for row in rows), np.int8)
    counts, labels = (
        np.array([row[name] for row in rows], float) for name in ("count", "toxic")
    )
    return LabelModel.fit(votes.reshape(-1, len(voters.names)), counts, labels)


def _assign_weak_labels(
    texts: DataFrame, voters: Voters, model: LabelModel
) -> DataFrame:
    def label_by_posterior(batch: pa.RecordBatch) -> Columns:
        return {
            "text": batch["text"],
            "toxic": model.posterior(voters.votes(batch["text"])),
        }

    return map_batches(texts, label_by_posterior, "text string, toxic double")
