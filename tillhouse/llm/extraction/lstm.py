"""A bidirectional LSTM for sequence labelling, with backpropagation through time.

Sequences are concatenated into one matrix. Each time step takes one item from every active
sequence, so no padding is needed, and both directions share the same batched matrix products.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tillhouse.llm import arrays
from tillhouse.llm.fitting import Adam, sigmoid


class BiLSTM:
    def __init__(self, inputs: int, width: int = 32, hidden: int = 16, seed: int = 0):
        self._chance = np.random.default_rng(seed)
        shapes = {
            "embed": (inputs, width),
            "from_input": (2, width, 4 * hidden),
            "from_state": (2, hidden, 4 * hidden),
            "read_input": (width, 1),
            "read_state": (2, hidden, 1),
        }
        self.weights = {
            name: self._chance.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        # Gate order: forget, input, output, candidate. A forget bias of 1 retains state early on.
        self.weights["gate_bias"] = np.zeros((2, 1, 4 * hidden), np.float32)
        self.weights["gate_bias"][:, :, :hidden] = 1

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit of each item. ``lengths`` holds the sequence lengths."""
        return _ForwardPass(self.weights, features, lengths).scores

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean logistic loss, keyed by weight name."""
        forward = _ForwardPass(self.weights, features, lengths)
        return forward.backward((sigmoid(forward.scores) - labels) / len(labels))

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int,
        batch_size: int = 24,
    ) -> None:
        """Train on ``(features, labels)`` pairs, batching sequences of similar length."""
        by_length = sorted(examples, key=lambda example: len(example[1]))
        starts = np.arange(0, len(by_length), batch_size)
        schedule = np.concatenate(
            [self._chance.permutation(starts) for _ in range(epochs)]
        )
        optimizer = Adam(self.weights)
        for step, start in enumerate(schedule):
            features, labels = zip(*by_length[start : start + batch_size])
            lengths = np.array([len(sequence) for sequence in labels])
            gradients = self.gradients(
                np.concatenate(features), lengths, np.concatenate(labels)
            )
            optimizer.step(gradients, rate=0.02 * (1 - step / len(schedule)))


class _ForwardPass:
    """A forward pass that caches activations for backpropagation. Axis 0 is the direction."""

    def __init__(
        self, weights: dict[str, np.ndarray], features: np.ndarray, lengths: np.ndarray
    ):
        self._weights, self._items = weights, features
        self._order, self._steps = _schedule(lengths)
        self._embedded = np.maximum(features @ weights["embed"], 0)
        self._gates = (
            self._embedded[self._order] @ weights["from_input"] + weights["gate_bias"]
        )
        hidden_size = weights["from_state"].shape[1]
        self._states, self._cells = np.zeros(
            (2, 2, len(features), hidden_size), features.dtype
        )

        state = cell = np.zeros((2, len(lengths), hidden_size), features.dtype)
        for step in self._steps:
            gates = self._gates[:, step]
            n_active = step.stop - step.start
            gates += state[:, :n_active] @ weights["from_state"]
            gates[..., :-hidden_size] = sigmoid(gates[..., :-hidden_size])
            gates[..., -hidden_size:] = np.tanh(gates[..., -hidden_size:])
            forget_gate, input_gate, output_gate, candidate = _split_gates(gates)
            self._cells[:, step] = cell = (
                forget_gate * cell[:, :n_active] + input_gate * candidate
            )
            self._states[:, step] = state = output_gate * np.tanh(cell)

        self.scores = (self._embedded @ weights["read_input"])[:, 0]
        for order, logits in zip(self._order, self._states @ weights["read_state"]):
            self.scores[order] += logits[:, 0]

    def backward(self, d_scores: np.ndarray) -> dict[str, np.ndarray]:
        weights = self._weights
        d_scores = d_scores[:, None]
        d_states = d_scores[self._order] @ weights["read_state"].mT
        d_cells = np.zeros_like(self._cells)
        d_gates = np.zeros_like(self._gates)
        prev_states = np.zeros_like(self._states)
        for prev, step in reversed(list(pairwise([None, *self._steps]))):
            prev = prev and slice(prev.start, prev.start + step.stop - step.start)
            forget_gate, input_gate, output_gate, candidate = _split_gates(
                self._gates[:, step]
            )
            tanh_cell = np.tanh(self._cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            gate_gradients = (
                d_cell
                * (self._cells[:, prev] if prev else 0)
                * forget_gate
                * (1 - forget_gate),
                d_cell * candidate * input_gate * (1 - input_gate),
                d_states[:, step] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_gates[:, step] = np.concatenate(gate_gradients, axis=2)
            if prev:
                d_cells[:, prev] = d_cell * forget_gate
                d_states[:, prev] += d_gates[:, step] @ weights["from_state"].mT
                prev_states[:, step] = self._states[:, prev]

        d_embedded = d_scores @ weights["read_input"].T
        for order, gradient in zip(self._order, d_gates @ weights["from_input"].mT):
            d_embedded[order] += gradient
        return {
            "embed": self._items.T @ (d_embedded * (self._embedded > 0)),
            "from_input": self._embedded[self._order].mT @ d_gates,
            "from_state": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "read_input": self._embedded.T @ d_scores,
            "read_state": self._states.mT @ d_scores[self._order],
        }


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, gates.shape[1], 4, -1).transpose(2, 0, 1, 3)


def _schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the item order for each direction, and the slice of it for each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time = arrays.parent_indices(n_active)
    sequence = longest_first[arrays.expand_ranges(np.zeros_like(n_active), n_active)]
    offsets = arrays.lengths_to_offsets(lengths)
    order = np.array([offsets[sequence] + time, offsets[sequence + 1] - 1 - time])
    return order, [
        slice(*step) for step in pairwise(arrays.lengths_to_offsets(n_active).tolist())
    ]
