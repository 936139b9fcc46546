"""Gradient-boosted oblivious trees, fitted on a small table and applied as a column expression.

All nodes on one level of an oblivious tree use the same split, so a tree is a list of splits and a
table of leaf values. This allows scoring each element of an array in place, whereas a row-based
model would need a shuffle to reassemble the array.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import let
from tillhouse.llm.fitting import sigmoid

_TREES_SCHEMA = "array<struct<questions:array<array<int>>,leaves:array<double>>>"


@dataclass(frozen=True)
class Tree:
    """Each ``(feature, threshold)`` split sets a leaf index bit if the threshold is exceeded."""

    questions: list[tuple[int, int]]
    leaves: list[float]

    def values(self, features: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(features), int)
        for feature, threshold in self.questions:
            leaf = 2 * leaf + (features[:, feature] > threshold)
        return np.array(self.leaves)[leaf]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5
    ) -> Self:
        """Fit by Newton boosting on logistic loss. Features must be small non-negative integers."""
        margins, ensemble = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), depth)
            )
            margins += ensemble[-1].values(features)
        return cls(ensemble)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.values(features) for tree in self.trees)

    def margin(self, features: Column) -> Column:
        """Compute ``margins`` for one feature array as a column expression."""
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )

        def score(tree: Column, x: Column) -> Column:
            def apply_split(leaf: Column, split: Column) -> Column:
                return 2 * leaf + (x[split[0]] > split[1]).cast("int")

            return tree["leaves"][F.aggregate(tree["questions"], F.lit(0), apply_split)]

        return let(
            features,
            lambda x: F.aggregate(trees, F.lit(0.0), lambda m, t: m + score(t, x)),
        )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> Tree:
    """Grow a tree level by level, choosing the split with the highest gain over all leaves."""
    leaf, splits = np.zeros(len(residuals), int), []
    n_bins = features.max(initial=0) + 1

    def cumulative_histogram(column: np.ndarray, weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(leaf * n_bins + column, weights, n_bins << len(splits))
        return histogram.reshape(-1, n_bins).cumsum(axis=1)

    def compute_gains(column: np.ndarray) -> np.ndarray:
        r = cumulative_histogram(column, residuals)
        h = cumulative_histogram(column, hessians)
        return (
            r**2 / (h + l2_reg) + (r[:, -1:] - r) ** 2 / (h[:, -1:] - h + l2_reg)
        ).sum(axis=0)

    for _ in range(depth):
        best_split = np.argmax([compute_gains(column) for column in features.T])
        feature, threshold = divmod(int(best_split), int(n_bins))
        leaf = 2 * leaf + (features[:, feature] > threshold)
        splits.append((feature, threshold))
    residual_sums, hessian_sums = (
        np.bincount(leaf, w, 1 << depth) for w in (residuals, hessians)
    )
    return Tree(
        splits,
        (learning_rate * residual_sums / (hessian_sums + l2_reg)).round(4).tolist(),
    )
