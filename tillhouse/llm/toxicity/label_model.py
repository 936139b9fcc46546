"""A generative label model that estimates voter accuracy without requiring ground truth.

Votes are conditioned on a latent label. Voters that agree more than the label explains, such as
near-identical rules, are linked in a dependency forest (Chow and Liu, 1968) to avoid double-counting
their evidence. Both the forest and the conditional probability tables are fitted by
expectation-maximisation on vote pattern counts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillhouse.llm.fitting import sigmoid

# Pseudocounts added to every table: rows are labels, columns are the votes -1, 0 and 1.
_VOTE_PRIOR = np.array([[0.3, 0.6, 0.1], [0.1, 0.6, 0.3]])
# Minimum conditional mutual information given the label, in nats per text, for two voters to be
# treated as dependent.
_DEPENDENCY_THRESHOLD = 0.01


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model of votes.

    ``tables`` is indexed by ``[voter, label, parent vote, vote]``. In ``parents``, -1 marks a root.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray | None = None,
        steps: int = 60,
    ) -> Self:
        """Fit on vote patterns, their counts and optional true labels (NaN where unknown).

        Labelled texts are upweighted to carry at least as much total weight as unlabelled ones, so
        they anchor the fit at any corpus size.
        """
        labels = np.full(len(counts), np.nan) if labels is None else labels
        is_labelled = ~np.isnan(labels)
        labelled_weight = max(
            1, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
        )
        weights = counts * np.where(is_labelled, labelled_weight, 1)
        toxic_prob = np.where(is_labelled, labels, sigmoid(2.0 * votes.sum(axis=1)))
        for _ in range(steps):
            model = cls._best_for(
                votes, weights * np.array([1 - toxic_prob, toxic_prob])
            )
            toxic_prob = np.where(is_labelled, labels, model.posterior(votes))
        return model

    @classmethod
    def _best_for(cls, votes: np.ndarray, weights_by_label: np.ndarray) -> Self:
        one_hot = np.eye(3)[votes + 1]
        flat = one_hot.reshape(len(votes), 3 * votes.shape[1])
        joint_counts = np.array(
            [flat.T * weights @ flat for weights in weights_by_label]
        )
        parents = _dependency_forest(joint_counts.reshape(2, *one_hot.shape[1:] * 2))
        parent_one_hot = np.eye(3)[_parent_votes(votes, parents) + 1]
        counts = (
            np.einsum("yn,nvp,nvc->vypc", weights_by_label, parent_one_hot, one_hot)
            + _VOTE_PRIOR[:, None]
        )
        marginals = counts.sum(axis=2)
        correct = marginals[:, 0, 0] + marginals[:, 1, 2]
        incorrect = marginals[:, 0, 2] + marginals[:, 1, 0]
        prior = (weights_by_label[1].sum() + 0.1) / (weights_by_label.sum() + 1)
        conditional_probs = counts / counts.sum(axis=3, keepdims=True)
        return cls(prior, parents, conditional_probs, correct / (correct + incorrect))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        voter_idx = np.arange(votes.shape[1])
        margins = log_ratios[
            voter_idx, _parent_votes(votes, self.parents) + 1, votes + 1
        ].sum(axis=1)
        return sigmoid(margins + np.log(self.prior / (1 - self.prior)))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents])


def _dependency_forest(joint_counts: np.ndarray) -> np.ndarray:
    """Build the Chow-Liu forest from ``[label, voter, vote, voter, vote]`` counts."""
    joint = joint_counts + 1e-9
    joint /= joint.sum(axis=(0, 2, 4), keepdims=True)
    independent = joint.sum(axis=2, keepdims=True) * joint.sum(axis=4, keepdims=True)
    independent /= joint.sum(axis=(2, 4), keepdims=True)
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))

    parents = np.full(len(mutual_info), -1)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        frontier_weights = np.where(visited[:, None] & ~visited, mutual_info, -1)
        parent, child = np.unravel_index(frontier_weights.argmax(), mutual_info.shape)
        parents[child] = (
            parent if mutual_info[parent, child] >= _DEPENDENCY_THRESHOLD else -1
        )
        visited[child] = True
    return parents
