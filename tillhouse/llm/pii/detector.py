"""PII detection: classify candidate spans with boosted trees and calibrated thresholds.

A fitted detector is a single column expression: it runs no Python on the executors, needs no
shuffle, and scores each row on its text alone, regardless of other columns. Null or empty text
yields no spans.
"""

from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let, prefix_scan
from tillhouse.llm.fitting import Adam, sigmoid
from tillhouse.llm.pii.boosting import BoostedTrees
from tillhouse.llm.pii.candidates import KINDS, candidates, features, is_well_formed
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.runtime import bounded_sample, or_empty, stored


@dataclass(frozen=True)
class Detector:
    """Scores PII candidates as ``sigmoid(slope * margin + shift)``, with a threshold per kind."""

    trees: BoostedTrees
    slope: float
    shift: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, max_candidates: int = 100_000, miss_cost: float = 2.0
    ) -> Self:
        """Fit on each ``text`` and its labelled ``spans``, given as ``(kind, start, end)``.

        At most ``max_candidates`` candidates are sampled. Candidates from 70% of the texts train
        the trees; the rest are held out for calibration and threshold selection, where a false
        negative costs ``miss_cost`` times as much as a false positive.
        """
        candidate = F.col("candidate")
        is_pii = F.exists("spans", lambda span: _span_key(span) == _span_key(candidate))
        labelled_df = examples.select(
            (F.pmod(F.xxhash64("text"), F.lit(10)) >= 7).alias("held_out"),
            "spans",
            F.explode(candidates(or_empty(F.col("text")))).alias("candidate"),
        ).select(
            "held_out",
            features(candidate).alias("features"),
            F.coalesce(is_pii, F.lit(False)).alias("label"),
            F.xxhash64(candidate).alias("key"),
        )
        rows = bounded_sample(
            stored(labelled_df, "candidates"), max_candidates, "key"
        ).collect()
        if len({(row.held_out, row.label) for row in rows}) < 4:
            raise ValueError(
                "The examples hold too few true and false candidates to fit on"
            )
        held_out, x, labels, _ = (np.array(column) for column in zip(*rows))

        trees = BoostedTrees.fit(x[~held_out], labels[~held_out])
        x, labels = x[held_out], labels[held_out]
        slope, shift = _fit_platt_scaling(trees.margins(x), labels)
        probabilities = sigmoid(slope * trees.margins(x) + shift)
        # The leading features are a one-hot encoding of the kind.
        thresholds = {
            kind: _min_cost_threshold(
                probabilities[kind_mask], labels[kind_mask], miss_cost
            )
            for kind, kind_mask in zip(KINDS, x.T == 1)
        }
        return cls(trees, slope, shift, thresholds)

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text as ``(start, end, kind, base, chance)``, sorted by start.

        Offsets are in code points and the end is exclusive. ``base`` spans are well-formed matches
        of the base patterns; they are always kept, with a probability (``chance``) of 1. Any other
        candidate is kept if it meets its kind's threshold and is not contained in an earlier span.
        """
        threshold_map = F.create_map(
            *(F.lit(x) for pair in self.thresholds.items() for x in pair)
        )

        def score_candidate(candidate: Column) -> Column:
            margin = self.slope * self.trees.margin(features(candidate)) + self.shift
            return let(
                candidate["base"] & is_well_formed(candidate),
                lambda is_base: F.struct(
                    candidate["start"].alias("start"),
                    (-candidate["end"]).alias("longest_first"),
                    (~is_base).alias("added"),
                    F.when(is_base, 0.0)
                    .otherwise(1 / (1 + F.exp(margin)))
                    .alias("doubt"),
                    candidate["kind"].alias("kind"),
                ),
            )

        def drop_nested_spans(sorted_spans: Column) -> Column:
            def null_if_nested(span: Column, prev_max_end: Column) -> Column:
                end = -span["longest_first"]
                output_span = F.struct(
                    span["start"].alias("start"),
                    end.alias("end"),
                    span["kind"].alias("kind"),
                    (~span["added"]).alias("base"),
                    (1 - span["doubt"]).alias("chance"),
                )
                return F.when(~span["added"] | (end > prev_max_end), output_span)

            ends = F.transform(sorted_spans, lambda span: -span["longest_first"])
            return F.array_compact(
                F.zip_with(sorted_spans, _previous_max_ends(ends), null_if_nested)
            )

        scored = F.transform(candidates(or_empty(text)), score_candidate)
        accepted = F.filter(
            scored, lambda span: 1 - span["doubt"] >= threshold_map[span["kind"]]
        )
        return let(F.sort_array(accepted), drop_nested_spans)

    def redacted(self, text: Column) -> Column:
        """Replace each span, or group of overlapping spans, with a placeholder such as ``[EMAIL]``.

        Null text stays null.
        """

        def replace_spans(spans: Column, characters: Column) -> Column:
            # Index a character array: substring would rescan from the start for every span.
            def build_fragment(span: Column, prev_max_end: Column) -> Column:
                start = F.coalesce(span["start"], F.size(characters))
                gap = F.transform(
                    F.sequence(prev_max_end, start - 1), lambda i: characters[i]
                )
                placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.concat_ws(
                    "",
                    F.when(start > prev_max_end, gap),
                    F.when(start >= prev_max_end, placeholder),
                )

            return F.concat_ws(
                "", F.zip_with(spans, _previous_max_ends(spans["end"]), build_fragment)
            )

        def redact_if_needed(spans: Column) -> Column:
            redacted_text = let(
                F.split(text, ""), lambda characters: replace_spans(spans, characters)
            )
            return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

        return let(self.spans(text), redact_if_needed)


@cache
def default_detector(spark: SparkSession) -> Detector:
    """Fit a detector on synthetic examples. Labelled text from the corpus would be more accurate."""
    return Detector.fit(generate_synthetic_examples(spark))


def _span_key(span: Column) -> Column:
    return F.struct(*(span[field].alias(field) for field in ("kind", "start", "end")))


def _previous_max_ends(ends: Column) -> Column:
    """Return the running maximum end offset before each span, plus one value after the last."""
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Label smoothing keeps the slope finite on perfectly separable data."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack((margins, np.ones(len(margins))))
    weights = np.array([1.0, 0.0])
    optimizer = Adam({"line": weights})
    for _ in range(300):
        optimizer.step(
            {"line": (sigmoid(inputs @ weights) - targets) @ inputs}, rate=0.02
        )
    return tuple(weights.tolist())


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one on ties."""
    thresholds = np.arange(1, 20) / 20
    predictions = probabilities >= thresholds[:, None]
    cost = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    best_thresholds = thresholds[cost == cost.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
