"""A GRU language model with a class-factored softmax, which runs on the token IDs within a single task.

A token's probability is P(class) * P(token | class) (Goodman, 2001), so each prediction evaluates only a small
part of the vocabulary. Hidden states have one column per sequence in the batch.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import row_indices, run_start_mask
from landfall.llm.optimiser import Adam

# Terminates every document. As an input it also resets the hidden state, which keeps documents independent.
END_TOKEN_ID = 0

_PREDICTION_BATCH_SIZE = 8192


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class WindowLoss(NamedTuple):
    """A window's mean negative log-likelihood, its gradient, and the final hidden state."""

    loss: float
    gradient: np.ndarray
    state: np.ndarray


class Gru:
    """The GRU network. All parameters are views of ``weights``, so models can be averaged as flat arrays.

    The output layer has one row per class followed by one row per token; its last column is the bias.
    """

    def __init__(
        self, class_edges: np.ndarray, hidden: int, weights: np.ndarray | None = None
    ):
        self.class_edges = class_edges
        self.hidden = hidden
        self._classes = len(class_edges) - 1
        vocab_size = class_edges[-1]
        self._class_of = row_indices(np.diff(class_edges)).astype(np.uint16)
        gate_dim = 3 * hidden
        shapes = [
            (vocab_size, hidden),
            (gate_dim, hidden),
            (gate_dim, hidden),
            (gate_dim, 1),
            (self._classes + vocab_size, hidden + 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.weights = (
            np.zeros(ends[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        views = map(np.reshape, np.split(self.weights, ends[:-1]), shapes)
        self._embedding, self._input, self._recurrent, self._gate_bias, self._output = (
            views
        )

    def __reduce__(self) -> tuple:
        return Gru, (self.class_edges, self.hidden, self.weights)

    @classmethod
    def initial(
        cls, counts: np.ndarray, num_classes: int, hidden: int, seed: int
    ) -> Gru:
        """Initialise a model that approximates the unigram distribution of ``counts``, which must be positive.

        Classes are ID ranges with equal sums of square-root counts, so frequent tokens fall into small classes.
        """
        sqrt_counts = np.sqrt(counts)
        bins = (np.cumsum(sqrt_counts) - sqrt_counts) * num_classes // sqrt_counts.sum()
        model = cls(
            np.append(np.flatnonzero(run_start_mask(bins)), len(counts)), hidden
        )
        rng = np.random.default_rng(seed)
        init_stds = (
            (model._embedding, 0.1),
            (model._input, hidden**-0.5),
            (model._recurrent, hidden**-0.5),
        )
        for matrix, std in (*init_stds, (model._output, 0.01)):
            matrix[:] = rng.normal(0, std, matrix.shape)
        model._output[:, -1] = np.log(
            np.append(np.bincount(model._class_of, counts), counts) / counts.sum()
        )
        return model

    def with_weights(self, weights: np.ndarray | None) -> Gru:
        """Return a model of the same shape with a copy of ``weights``, or with zero weights if it is None."""
        return Gru(self.class_edges, self.hidden, weights)

    def log_likelihoods(self, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document. Every document must end in ``END_TOKEN_ID``.

        Documents are processed as a batch, sorted longest first, with hidden states carried across windows.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        positions = offsets[:-1][order]
        ends = offsets[1:][order]
        state = np.zeros((self.hidden, len(order)), np.float32)
        totals = np.zeros(len(order))
        while num_active := np.count_nonzero(positions < ends):
            positions = positions[:num_active]
            ends = ends[:num_active]
            num_steps = np.clip(
                _PREDICTION_BATCH_SIZE // num_active, 1, ends[0] - positions[0]
            )
            window = positions + np.arange(num_steps)[:, None]
            states, state, _ = self._advance(
                ids.take(window - 1, mode="wrap"), state[:, :num_active]
            )
            log_probs = self._predict(states, ids.take(window, mode="wrap"))
            totals[order[:num_active]] += log_probs.sum(
                axis=0, dtype=np.float64, where=window < ends
            )
            positions = positions + num_steps
        return totals

    def train(
        self, ids: np.ndarray, window: int, batch_size: int, learning_rate: float
    ) -> None:
        """Train for one epoch on concatenated documents, linearly decaying the learning rate to a tenth.

        The IDs are split into ``batch_size`` contiguous sequences. Uses truncated backpropagation through time:
        the hidden state is carried across windows, but gradients stop at the start of each window.
        """
        seq_length = math.ceil(len(ids) / batch_size)
        state = np.zeros((self.hidden, batch_size), np.float32)
        optimiser = Adam(self.weights)
        for start in range(0, seq_length, window):
            positions = np.arange(start, min(start + window, seq_length))[
                :, None
            ] + seq_length * np.arange(batch_size)
            inputs = ids.take(positions - 1, mode="wrap")
            targets = ids.take(positions, mode="wrap")
            _, gradient, state = self.window_loss(inputs, targets, state)
            optimiser.step(gradient, learning_rate * (1 - 0.9 * start / seq_length))

    def window_loss(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> WindowLoss:
        """Run the forward and backward passes over one window, given one row of IDs per time step."""
        gradient = self.with_weights(None)
        hidden = self.hidden
        states, last_state, caches = self._advance(inputs, state)
        state_grads = np.empty_like(states)
        loss = -self._predict(states, targets, gradient._output, state_grads).mean(
            dtype=np.float64
        )

        preact_grads = np.empty((len(inputs), 3 * hidden, inputs.shape[1]), np.float32)
        carry_grad = 0
        for t, (prev_state, gates, recurrent_proj, candidate) in reversed(
            list(enumerate(caches))
        ):
            grads = preact_grads[t]
            state_grad = np.ascontiguousarray(state_grads[t, :, :-1].T) + carry_grad
            direct_grad = state_grad * gates[hidden:]
            np.multiply(
                state_grad - direct_grad,
                1 - candidate * candidate,
                out=grads[2 * hidden :],
            )
            np.multiply(grads[2 * hidden :], recurrent_proj, out=grads[:hidden])
            np.multiply(
                state_grad, prev_state - candidate, out=grads[hidden : 2 * hidden]
            )
            grads[: 2 * hidden] *= gates * (1 - gates)
            recurrent_grads = grads.copy()
            recurrent_grads[2 * hidden :] *= gates[:hidden]
            gradient._recurrent += recurrent_grads @ prev_state.T
            carry_grad = direct_grad + self._recurrent.T @ recurrent_grads
            carry_grad[:, inputs[t] == END_TOKEN_ID] = 0

        gradient._gate_bias[:, 0] = preact_grads.sum(axis=0).sum(axis=1)
        gradient._input[:] = (preact_grads @ self._embedding.take(inputs, axis=0)).sum(
            axis=0
        )
        for unit, grads in enumerate((self._input.T @ preact_grads).swapaxes(0, 1)):
            gradient._embedding[:, unit] = np.bincount(
                inputs.ravel(), grads.ravel(), len(self._embedding)
            )
        return WindowLoss(loss, gradient.weights / targets.size, last_state)

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[_StepCache]]:
        """Run the forward pass and return all hidden states, the final state, and the per-step caches.

        The hidden states are indexed by (time, sequence, unit); the last unit is a constant 1 for the bias.
        """
        hidden, caches = self.hidden, []
        state_mask = (inputs != END_TOKEN_ID).astype(np.float32)
        gate_bias = np.repeat(self._gate_bias, inputs.shape[1], axis=1)
        states = np.ones((*inputs.shape, hidden + 1), np.float32)
        for t, embedded in enumerate(self._embedding.take(inputs, axis=0)):
            prev_state = state * state_mask[t]
            input_proj = self._input @ embedded.T
            recurrent_proj = self._recurrent @ prev_state
            input_proj += gate_bias
            gates = input_proj[: 2 * hidden]
            candidate = input_proj[2 * hidden :]
            gates += recurrent_proj[: 2 * hidden]
            _sigmoid_inplace(gates)
            candidate += gates[:hidden] * recurrent_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = candidate + gates[hidden:] * (prev_state - candidate)
            states[t, :, :-1] = state.T
            caches.append(
                _StepCache(prev_state, gates, recurrent_proj[2 * hidden :], candidate)
            )
        return states, state, caches

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        output_grads: np.ndarray | None = None,
        state_grads: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probability of each target, and fill the two gradient arrays in place if given."""
        order = np.argsort(self._class_of.take(targets), axis=None, kind="stable")
        features = states.reshape(targets.size, -1).take(order, axis=0)
        tokens = targets.take(order).astype(np.intp)
        classes = self._class_of.take(tokens).astype(np.intp)
        feature_grads = np.zeros_like(features)

        def target_log_softmax(
            outputs: slice, examples: slice, labels: np.ndarray
        ) -> np.ndarray:
            logits = self._output[outputs] @ features[examples].T
            logits -= logits.max(axis=0)
            flat_indices = labels * len(labels) + np.arange(len(labels))
            target_logits = logits.take(flat_indices)
            probs = np.exp(logits, out=logits)
            normalisers = probs.sum(axis=0)
            if output_grads is not None:
                probs /= normalisers
                probs.ravel()[flat_indices] -= 1
                output_grads[outputs] = probs @ features[examples]
                feature_grads[examples] += probs.T @ self._output[outputs]
            return target_logits - np.log(normalisers)

        log_probs = target_log_softmax(slice(self._classes), slice(None), classes)
        example_ranges = pairwise(
            np.searchsorted(classes, np.arange(self._classes + 1)).tolist()
        )
        for (id_start, id_end), (start, end) in zip(
            pairwise(self.class_edges.tolist()), example_ranges, strict=True
        ):
            if id_end - id_start > 1 and end > start:
                outputs, examples = slice(
                    self._classes + id_start, self._classes + id_end
                ), slice(start, end)
                log_probs[examples] += target_log_softmax(
                    outputs, examples, tokens[examples] - id_start
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if state_grads is not None:
            state_grads[:] = feature_grads.take(
                inverse_order.reshape(targets.shape), axis=0
            )
        return log_probs.take(inverse_order.reshape(targets.shape))


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the logistic sigmoid in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
