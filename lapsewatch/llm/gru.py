"""A byte-level bidirectional GRU implemented in NumPy.

The network reads byte windows forwards and backwards and classifies each position from both hidden
states (Cho et al., "Learning phrase representations using RNN encoder-decoder", 2014). The two
directions are vectorized together. Arrays are indexed ``[gate, direction, window, unit]``, after
any time axis; the gate order is update, reset, candidate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

PAD = 256

_VOCAB_SIZE = PAD + 1
_GATE_SATURATION_LOGIT = 60.0
_WINDOWS_PER_BATCH = 512
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    units: int = 12
    window_bytes: int = 48
    steps: int = 250
    batch_windows: int = 64
    learning_rate: float = 0.04
    seed: int = 0


class ByteGRU:
    """Bidirectional GRU classifier with inference and backpropagation."""

    def __init__(self, num_classes: int, units: int, rng: np.random.Generator):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, units**-0.5, shape).astype(np.float32)

        self.inputs = init_weights(3, 2 * _VOCAB_SIZE, units)
        self.recurrent = init_weights(3, 2, units, units)
        self.outputs = init_weights(2, num_classes, units)
        self.bias = np.zeros((num_classes, 1, 1), np.float32)
        self.inputs[0] += 1
        # Saturate the update gate on padding so the hidden state passes through unchanged.
        self.inputs[0, PAD::_VOCAB_SIZE] = _GATE_SATURATION_LOGIT

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Map tokens ``[window, time]`` to probabilities ``[class, time, window]``, 0 at padding."""
        states, _ = self._run(_bidirectional_indices(windows), keep_tape=False)
        return self._classify(states) * (windows.T != PAD)

    def pool(self, texts: Sequence[bytes], window_bytes: int) -> np.ndarray:
        """Average class probabilities over all bytes of each text, using consecutive windows."""
        windows, text_indices = split_into_windows(texts, window_bytes)
        totals = np.zeros((len(texts), len(self.bias)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_indices[batch],
                self.label_positions(windows[batch]).sum(axis=1).T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of mean per-position cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        states, tape = self._run(input_ids, keep_tape=True)
        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= (windows.T != PAD) / max((windows != PAD).sum(), 1)

        units = states.shape[-1]
        d_direction_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_outputs = d_direction_logits @ states.reshape(2, -1, units)
        d_states = (d_direction_logits.mT @ self.outputs).reshape(states.shape)
        d_recurrent = np.zeros_like(self.recurrent)
        d_gate_inputs = np.empty((3, *input_ids.shape, units), states.dtype)
        d_prev_state = 0
        for time in reversed(range(len(tape))):
            prev_state, update, reset, candidate, candidate_proj = tape[time]
            d_state = d_states[:, time] + d_prev_state
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_gate_inputs[0, time] = (
                d_state * (prev_state - candidate) * update * (1 - update)
            )
            d_gate_inputs[1, time] = d_candidate * candidate_proj * reset * (1 - reset)
            d_gate_inputs[2, time] = d_candidate
            d_hidden_proj = d_gate_inputs[:, time].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_prev_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_gate_inputs
        ]
        d_bias = d_logits.sum(axis=(1, 2), keepdims=True)
        return [np.reshape(d_inputs, self.inputs.shape), d_recurrent, d_outputs, d_bias]

    def _run(self, input_ids: np.ndarray, keep_tape: bool) -> tuple[np.ndarray, list]:
        """Return the hidden states and, if ``keep_tape``, the activations for backpropagation.

        States are indexed ``[direction, time, window, unit]``, each direction in processing order.
        """
        num_steps, _, num_windows = input_ids.shape
        states = np.empty(
            (2, num_steps, num_windows, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        tape = []
        for time in range(num_steps):
            gate_inputs = self.inputs.take(input_ids[time], axis=1)
            hidden_proj = state @ self.recurrent
            gate_inputs[:2] += hidden_proj[:2]
            update, reset = _sigmoid_in_place(gate_inputs[:2])
            gate_inputs[2] += reset * hidden_proj[2]
            candidate = np.tanh(gate_inputs[2], out=gate_inputs[2])
            if keep_tape:
                tape.append((state, update, reset, candidate, hidden_proj[2]))
            state = np.add(candidate, update * (state - candidate), out=states[:, time])
        return states, tape

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, num_steps, num_windows, units = states.shape
        direction_logits = (self.outputs @ states.reshape(2, -1, units).mT).reshape(
            2, -1, num_steps, num_windows
        )
        scores = direction_logits[0] + direction_logits[1, :, ::-1] + self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        return np.divide(scores, scores.sum(axis=0), out=scores)


def train(
    num_classes: int,
    sample_batch: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]],
    settings: TrainingConfig,
) -> ByteGRU:
    """Train a network with Adam, calling ``sample_batch`` for each step's windows and labels."""
    rng = np.random.default_rng(settings.seed)
    network = ByteGRU(num_classes, settings.units, rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network.weights]
    for step in range(1, settings.steps + 1):
        learning_rate = settings.learning_rate * min(
            1, 2 * (1 - (step - 1) / settings.steps)
        )
        gradients = network.gradients(*sample_batch(rng))
        for weights, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (
                gradient * gradient - second_moment
            )
            denominator = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-7
            weights -= (
                learning_rate
                * first_moment
                / (1 - _ADAM_BETAS[0] ** step)
                / denominator
            )
    return network


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return right-padded windows of ``width`` tokens and the index of each one's source text."""
    lengths = np.array([len(text) for text in texts], int)
    window_counts = -(-lengths // width)
    tokens = np.full(window_counts.sum() * width, PAD, np.int16)
    for text, start in zip(
        texts, ((np.cumsum(window_counts) - window_counts) * width).tolist()
    ):
        tokens[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return tokens.reshape(-1, width), np.repeat(np.arange(len(texts)), window_counts)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, shaped ``[time, direction, window]``."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
