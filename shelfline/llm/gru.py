"""Inference and training for a bidirectional gated recurrent unit (GRU) network that labels each byte of a window.

Both directions are computed in the same step, so arrays have a direction axis. A batch of windows has
shape (position, window), and short windows are right-padded with ``PAD``.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256
_SYMBOLS = PAD + 1
_GATES = 3
_DIRECTIONS = 2


class Weights(NamedTuple):
    """GRU parameters or their gradients. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)


def init_weights(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights, with update gates biased to cover a range of memory timescales."""
    inputs = rng.normal(0, 0.3, (_GATES, _DIRECTIONS * _SYMBOLS, hidden_size))
    inputs[0] += np.linspace(-1.5, 0.5, hidden_size)
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (_GATES, _DIRECTIONS, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 0.1, (_DIRECTIONS, num_labels, hidden_size))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
        )
    )


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1, dtype=np.intp)


def label_probabilities(
    weights: Weights, windows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return probabilities of shape (position, label, window), appending per-step activations to ``tape`` if given."""
    state = np.zeros(
        (_DIRECTIONS, windows.shape[1], weights.inputs.shape[-1]), weights.inputs.dtype
    )
    direction_logits = np.empty(
        (len(windows), *weights.outputs.shape[:2], windows.shape[1]), state.dtype
    )
    for step, symbols in enumerate(_stack_bidirectional(windows)):
        gates = weights.inputs.take(symbols, axis=1)
        hidden_proj = state @ weights.recurrent
        update, reset, candidate = gates
        # Compute sigmoid(2x) via tanh, which is faster in numpy. All operations are in place.
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= update
        state += prev_state
        np.matmul(weights.outputs, state.mT, out=direction_logits[step])
        if tape is not None:
            tape.append((prev_state, gates, hidden_proj[2], state))
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean per-byte cross-entropy loss by backpropagation through time."""
    tape = []
    errors = label_probabilities(weights, windows, tape)
    errors[:, labels, np.arange(len(labels))] -= 1
    valid_mask = windows != PAD
    errors *= valid_mask[:, None] / valid_mask.sum()
    errors = np.stack([errors, errors[::-1]], axis=1)

    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_outputs = np.zeros_like(weights.outputs)
    grad_state, grad_gates = 0, []
    for error, (prev_state, (update, reset, candidate), hidden_proj, state) in zip(
        errors[::-1], tape[::-1]
    ):
        grad_outputs += error @ state
        grad_state = grad_state + error.mT @ weights.outputs
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_update = grad_state * (candidate - prev_state) * 2 * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_gates.append(np.stack([grad_update, grad_reset, grad_candidate]))
        grad_hidden_proj = np.stack([grad_update, grad_reset, grad_candidate * reset])
        grad_recurrent += prev_state.mT @ grad_hidden_proj
        grad_state = grad_state * (1 - update) + (
            grad_hidden_proj @ weights.recurrent.mT
        ).sum(axis=0)

    flat_indices = (
        np.arange(weights.inputs.size)
        .reshape(weights.inputs.shape)
        .take(_stack_bidirectional(windows)[::-1], axis=1)
    )
    grad_inputs = np.bincount(
        flat_indices.ravel(), np.stack(grad_gates, axis=1).ravel(), weights.inputs.size
    )
    grad_bias = errors[:, 0].sum(axis=(0, 2))[:, None]
    return Weights(
        grad_inputs.reshape(weights.inputs.shape),
        grad_recurrent,
        grad_outputs,
        grad_bias,
    )


def optimize_with_adam(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Update ``weights`` in place with one Adam step per (windows, labels) batch."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, (windows, labels)) in enumerate(zip(lr_schedule, batches), start=1):
        grads = compute_gradient(weights, windows, labels)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            clipped_grad = grad / max(grad_norm, 1)
            first_moment += 0.1 * (clipped_grad - first_moment)
            second_moment += 0.01 * (clipped_grad * clipped_grad - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
