"""A small bidirectional LSTM in NumPy for binary sequence labelling."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import lengths_to_offsets, sigmoid

_TRAINING_SLOTS, _LABELLING_SLOTS = 512, 8192
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation, indexed by step, direction and sequence."""

    inputs: np.ndarray
    is_real: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    readout: np.ndarray


class SequenceLabeller:
    """A dense layer feeding forward and backward LSTMs, with a logistic output over all three.

    Sequences are passed as the concatenated rows of one matrix, along with their lengths.
    """

    def __init__(
        self, num_features: int, width: int = 32, memory: int = 16, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return self._random.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.weights = {
            "dense": init_weights(num_features, width),
            "input": init_weights(2, width, 4 * memory),
            "recurrent": init_weights(2, memory, 4 * memory),
            "bias": np.zeros((2, 1, 4 * memory), np.float32),
            "output": init_weights(width + 2 * memory, 1)[:, 0],
        }

    def label(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a boolean label for each element, using its whole sequence as context."""
        labels = np.zeros(len(vectors), bool)
        for indices, mask in _iter_padded_batches(lengths, _LABELLING_SLOTS):
            logits = (
                self._forward(vectors[indices], mask).readout @ self.weights["output"]
            )
            labels[indices[mask]] = logits[mask] > 0
        return labels

    def fit(
        self,
        vectors: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        epochs: int = 8,
        learning_rate: float = 0.02,
    ) -> "SequenceLabeller":
        """Minimise the logistic loss with Adam, decaying the learning rate linearly to zero."""
        batches = list(_iter_padded_batches(lengths, _TRAINING_SLOTS))
        batch_order = [
            i for _ in range(epochs) for i in self._random.permutation(len(batches))
        ]
        moment1 = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        moment2 = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        for step, batch_index in enumerate(batch_order, start=1):
            indices, mask = batches[batch_index]
            step_size = learning_rate * (1 - step / (len(batch_order) + 1))
            step_size *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            for name, grad in self.loss(vectors[indices], mask, labels[indices])[
                1
            ].items():
                moment1[name] += (1 - _MOMENTUM) * (grad - moment1[name])
                moment2[name] += (1 - _SQUARE_MOMENTUM) * (grad**2 - moment2[name])
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-4)
                )
        return self

    def loss(
        self, vectors: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the loss on a padded batch and its gradients by backpropagation through time."""
        cache = self._forward(vectors, mask)
        weights = self.weights
        width = weights["input"].shape[1]
        hidden_size = weights["recurrent"].shape[1]
        logits = cache.readout @ weights["output"]
        d_logits = (sigmoid(logits) - labels) * mask
        d_dense, d_forward, d_backward = np.split(
            d_logits[..., None] * weights["output"],
            [width, width + hidden_size],
            axis=-1,
        )
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=-1
        )
        tanh_cells = np.tanh(cache.cells[1:])
        dstate_dcell = output_gate * (1 - tanh_cells**2) * cache.is_real
        d_gates = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                cache.cells[:-1] * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=-1,
        )
        d_gates *= cache.is_real
        d_state = d_cell = np.zeros_like(cache.states[0])
        for t in reversed(range(len(vectors))):
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * dstate_dcell[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=-1)
            d_state = d_gates[t] @ weights["recurrent"].mT
            d_cell = d_cell * forget_gate[t]

        d_inputs = d_gates @ weights["input"].mT
        d_dense = (d_dense + d_inputs[:, 0] + d_inputs[::-1, 1]) * (
            cache.inputs[:, 0] > 0
        )
        gradients = {
            "dense": np.tensordot(vectors, d_dense, ([0, 1], [0, 1])),
            "input": (cache.inputs.mT @ d_gates).sum(axis=0),
            "recurrent": (cache.states[:-1].mT @ d_gates).sum(axis=0),
            "bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": np.tensordot(d_logits, cache.readout),
        }
        return (np.logaddexp(0, logits) - labels * logits)[mask].sum(), gradients

    def _forward(self, vectors: np.ndarray, mask: np.ndarray) -> _ForwardCache:
        """Run the forward pass for both directions at once, zeroing the state at padded steps."""
        weights = self.weights
        hidden_size = self.weights["recurrent"].shape[1]
        dense = np.maximum(np.tensordot(vectors, weights["dense"], 1), 0)
        inputs = np.stack([dense, dense[::-1]], axis=1)
        mask = np.stack([mask, mask[::-1]], axis=1)[..., None]
        gates = inputs @ weights["input"] + weights["bias"]
        cells = np.zeros((len(gates) + 1, *gates.shape[1:3], hidden_size), gates.dtype)
        states = np.zeros_like(cells)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=-1)
        for t, z in enumerate(gates):
            z += states[t] @ weights["recurrent"]
            z[..., :-hidden_size], candidate[t] = sigmoid(
                z[..., :-hidden_size]
            ), np.tanh(candidate[t])
            cell = forget_gate[t] * cells[t] + input_gate[t] * candidate[t]
            cells[t + 1] = cell * mask[t]
            states[t + 1] = output_gate[t] * np.tanh(cells[t + 1])
        readout = np.concatenate([dense, states[1:, 0], states[:0:-1, 1]], axis=-1)
        return _ForwardCache(inputs, mask, gates, cells, states, readout)


def _iter_padded_batches(
    lengths: np.ndarray, slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch sequences by length, yielding row indices and a validity mask by step and sequence."""
    starts = lengths_to_offsets(lengths)[:-1]
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        batch, remaining = np.split(remaining, [max(1, slots // lengths[remaining[0]])])
        steps = np.arange(lengths[batch[0]])[:, None]
        yield starts[batch] + np.minimum(steps, lengths[batch] - 1), steps < lengths[
            batch
        ]
