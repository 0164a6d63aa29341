"""A bidirectional GRU for per-byte classification, trained by backpropagation through time.

The gates and candidate state use the softsign activation x / (1 + |x|), which is shaped like tanh
at a quarter of the cost. Texts are processed as batches of windows, so one long text has the same
per-byte throughput as many short ones. Each direction first reads a margin of context bytes.

Array axes: ``t`` time step, ``g`` gate (update, reset, candidate), ``d`` direction, ``b`` window,
``h`` and ``k`` hidden unit, ``c`` class.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetmart.llm.arrays import concat_ranges

# Padding symbol for both ends of a text. Its embedding is fixed at zero, so a zero state stays zero.
PAD = 256
MARGIN = 12
_SYMBOLS = PAD + 1
_READ_WIDTH, _READ_WINDOWS = 192, 1024
_TRAIN_WIDTH, _TRAIN_WINDOWS = 32, 96


class Windows:
    """Texts split into non-overlapping windows of ``width`` bytes that cover every byte."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        counts = -(-np.diff(offsets) // width)
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self._data, self._offsets = data, offsets
        self._starts = (offsets[self.owners] + width * concat_ranges(0, counts)).astype(
            np.int32
        )
        self._steps = np.arange(-MARGIN, width + MARGIN, dtype=np.int32)[:, None]

    def symbols(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows as ``[t, b]``, with a context margin on both sides."""
        positions = self._starts[window_idx] + self._steps
        text_idx = self.owners[window_idx]
        in_bounds = (positions >= self._offsets[text_idx]) & (
            positions < self._offsets[text_idx + 1]
        )
        return np.where(
            in_bounds, self._data.take(positions, mode="clip"), np.int16(PAD)
        )


class ByteGru(NamedTuple):
    """GRU weights: ``embedding[g, symbol of d, h]``, ``recurrent[g, d, h, k]``, ``output[d, c, h]``, ``bias[c]``."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, classes: int, hidden: int, rng: np.random.Generator) -> ByteGru:
        embedding = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, hidden))
        # Bias the update gates towards zero so the hidden state retains long-range context.
        embedding[0] -= 1
        embedding[:, PAD::_SYMBOLS] = 0
        recurrent = rng.normal(0, hidden**-0.5, (3, 2, hidden, hidden))
        output = rng.normal(0, hidden**-0.5, (2, classes, hidden))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (embedding, recurrent, output, np.zeros(classes))
            )
        )

    def label_bytes(self, text: bytes) -> np.ndarray:
        """Predict class probabilities for each byte of a text."""
        windows = Windows(
            np.frombuffer(text, np.uint8), np.array([0, len(text)]), _READ_WIDTH
        )
        window_probabilities = self.probabilities(
            windows.symbols(slice(None))
        ).transpose(2, 0, 1)
        return window_probabilities.reshape(-1, len(self.bias))[: len(text)]

    def label_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each text by averaging over its bytes. Empty texts get zeros."""
        windows = Windows(data, offsets, _READ_WIDTH)
        totals = np.zeros((len(offsets) - 1, len(self.bias)))
        for start in range(0, len(windows.owners), _READ_WINDOWS):
            batch = slice(start, start + _READ_WINDOWS)
            symbols = windows.symbols(batch)
            probabilities = self.probabilities(symbols)
            probabilities *= _is_byte(symbols)
            np.add.at(totals, windows.owners[batch], probabilities.sum(axis=0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities ``[t, c, b]`` for each position, excluding the margins."""
        return self._classify(self._states(_bidirectional_indices(symbols)))

    def loss_and_gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Compute the mean per-byte cross-entropy and its gradients, using each window's label for all its bytes."""
        inputs, tape = _bidirectional_indices(symbols), []
        states = self._states(inputs, tape)
        probabilities = self._classify(states)
        loss_weights = (_is_byte(symbols) / np.count_nonzero(_is_byte(symbols))).astype(
            states.dtype
        )
        one_hot = np.arange(len(self.bias))[:, None] == labels
        loss = -(np.log(probabilities + 1e-30) * one_hot * loss_weights).sum()

        grad_logits = (probabilities - one_hot) * loss_weights
        grad_output = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_output.swapaxes(2, 3) @ self.output
        grad_input, grad_hidden_proj = np.empty(
            (2, len(inputs), 3, *states.shape[1:]), states.dtype
        )
        grad_state = np.zeros_like(states[0])
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for step in reversed(range(len(inputs))):
            if step >= MARGIN:
                grad_state += grad_from_output[step - MARGIN]
            (update, reset), candidate, hidden_proj = tape[step]
            grad_candidate = grad_state * update * _softsign_derivative(candidate)
            grad_input[step, 0] = (
                grad_state
                * (candidate - states[step])
                * _softsign_derivative(2 * update - 1)
                / 2
            )
            grad_input[step, 1] = (
                grad_candidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
            )
            grad_input[step, 2] = grad_candidate
            grad_hidden_proj[step, :2], grad_hidden_proj[step, 2] = (
                grad_input[step, :2],
                grad_candidate * reset,
            )
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj[step] @ recurrent_transposed
            ).sum(axis=0)

        embedding = np.empty_like(self.embedding)
        for gate, unit in np.ndindex(3, embedding.shape[2]):
            embedding[gate, :, unit] = np.bincount(
                inputs.ravel(), grad_input[:, gate, ..., unit].ravel(), 2 * _SYMBOLS
            )
        embedding[:, PAD::_SYMBOLS] = 0
        recurrent = (states[:-1, None].swapaxes(3, 4) @ grad_hidden_proj).sum(axis=0)
        output = (grad_output @ states[MARGIN + 1 :]).sum(axis=0)
        return float(loss), ByteGru(
            embedding, recurrent, output, grad_logits.sum(axis=(0, 2))
        )

    def _states(self, inputs: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the forward pass and return the hidden states ``[t, d, b, h]``, including the initial state."""
        states = np.empty(
            (len(inputs) + 1, *inputs.shape[1:], self.embedding.shape[2]),
            self.embedding.dtype,
        )
        states[0] = 0
        for symbols, state, next_state in zip(inputs, states, states[1:]):
            input_proj = self.embedding.take(symbols, axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _softsign_inplace(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            _softsign_inplace(candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[0]
            next_state += state
            if tape is not None:
                tape.append((gates, candidate, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[MARGIN + 1 :].swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1]
        logits += self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        probabilities = np.exp(logits, out=logits)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        return probabilities


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    classes: int,
    hidden: int,
    steps: int,
    seed: int = 0,
) -> ByteGru:
    """Train a GRU with Adam on random windows of non-empty texts, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *map(len, texts)])
    windows = Windows(np.frombuffer(b"".join(texts), np.uint8), offsets, _TRAIN_WIDTH)
    labels = np.asarray(labels)[windows.owners]
    inverse_freq = 1 / np.bincount(labels)[labels]
    model = ByteGru.untrained(classes, hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step, batch in enumerate(
        rng.choice(
            len(labels), (steps, _TRAIN_WINDOWS), p=inverse_freq / inverse_freq.sum()
        ),
        1,
    ):
        _, gradients = model.loss_and_gradients(windows.symbols(batch), labels[batch])
        learning_rate = 0.04 * (1 - 0.95 * step / steps)
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return embedding indices ``[t, d, b]`` for both directions, each starting from its own margin."""
    return np.stack(
        [symbols[:-MARGIN], symbols[: MARGIN - 1 : -1] + _SYMBOLS], axis=1
    ).astype(np.intp)


def _is_byte(symbols: np.ndarray) -> np.ndarray:
    return symbols[MARGIN:-MARGIN, None] != PAD


def _softsign_inplace(values: np.ndarray) -> None:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2
