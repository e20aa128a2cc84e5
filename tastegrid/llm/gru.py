"""A bidirectional GRU (Cho et al., 2014) for per-byte classification, implemented in NumPy.

Inputs are symbol matrices of shape (time step, sequence). Both directions are computed in a
single loop, with the backward direction reading the time steps in reverse.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

# Right-padding symbol. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256
_VOCAB_SIZE = PAD + 1
_GATE_SATURATION = 100.0


class ByteGru(NamedTuple):
    """Weights of a byte-level GRU. Gates are ordered as update, reset, candidate."""

    embedding: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(cls, n_classes: int, units: int, rng: np.random.Generator) -> Self:
        embedding = rng.normal(0, 0.2, (3, 2 * _VOCAB_SIZE, units))
        embedding[0] += 0.5
        embedding[0, PAD::_VOCAB_SIZE] = _GATE_SATURATION
        recurrent = rng.normal(0, 0.3 / np.sqrt(units), (3, 2, units, units))
        output = rng.normal(0, 1 / np.sqrt(units), (2, n_classes, units))
        weights = embedding, recurrent, output, np.zeros((n_classes, 1))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (step, class, sequence), with 0 for padding."""
        return self._classify(symbols, self._states(symbols))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Self:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        tape = []
        states = self._states(symbols, tape)
        is_byte = symbols != PAD
        d_logits = self._classify(symbols, states)
        d_logits[:, labels, np.arange(len(labels))] -= is_byte
        d_logits /= max(is_byte.sum(), 1)
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states_from_output = d_logits.mT @ self.output

        d_inputs = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            (update, reset, candidate), candidate_proj = tape[step]
            d_state += d_states_from_output[step]
            d_gates = d_inputs[step]
            d_gates[2] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[1] = d_gates[2] * candidate_proj * 2 * reset * (1 - reset)
            d_gates[0] = (
                d_state * (states[step] - candidate) * 2 * update * (1 - update)
            )
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += states[step].mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)

        indices = np.arange(self.embedding.size).reshape(self.embedding.shape)
        lookups = indices.take(_stack_bidirectional(symbols), axis=1).swapaxes(0, 1)
        d_embedding = np.bincount(
            lookups.ravel(), d_inputs.ravel(), indices.size
        ).reshape(indices.shape)
        d_output = (d_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits[:, 0].sum(axis=(0, 2))
        return type(self)(d_embedding, d_recurrent, d_output, d_bias[:, None])

    def _states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        n_steps, batch_size = symbols.shape
        states = np.empty(
            (n_steps + 1, 2, batch_size, self.output.shape[2]), self.output.dtype
        )
        states[0] = 0
        for state, next_state, inputs in zip(
            states, states[1:], _stack_bidirectional(symbols)
        ):
            gates = self.embedding.take(inputs, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is faster to compute.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= gates[0]
            next_state += candidate
            if tape is not None:
                tape.append((gates, hidden_proj[2]))
        return states

    def _classify(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs *= (symbols != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def to_padded_symbols(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of a byte array as the columns of a padded matrix."""
    steps = np.arange(lengths.max())[:, None]
    return np.where(
        steps < lengths, data.take(starts + steps, mode="clip"), np.int16(PAD)
    )


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: np.ndarray,
) -> None:
    """Update the weights in place with Adam, using one (symbols, labels) batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        gradients = network.gradients(*batch)
        norm = max(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)), 1.0
        )
        for weight, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
