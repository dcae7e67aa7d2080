"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Arrays are time-major, (position, batch, ...): each step processes one position of every window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. The first axis is the direction for every array except ``bias``."""

    inputs: np.ndarray  # (direction, gate, token, hidden)
    recurrent: np.ndarray  # (direction, gate, hidden, hidden)
    outputs: np.ndarray  # (direction, label, hidden)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def random(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        # Padding zeroes the update gate, so it leaves the state unchanged and receives no gradient.
        inputs[:, _UPDATE, PAD] = -1e4
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((num_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))


class _Step(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def _forward_steps(net: Network, direction: int, tokens: np.ndarray) -> Iterator[_Step]:
    input_weights = net.inputs[direction]
    recurrent_weights = net.recurrent[direction]
    state = np.zeros((tokens.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_tokens in tokens[_DIRECTION_SLICES[direction]]:
        input_proj = input_weights.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent_weights
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, in place to avoid temporary arrays.
        gates += hidden_proj[:_CANDIDATE]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = state + gates[_UPDATE] * (candidate - state)
        yield _Step(state, prev_state, gates, hidden_proj[_CANDIDATE], candidate)


def _concat_hidden_states(steps: Iterable[_Step], direction: int) -> np.ndarray:
    return np.concatenate([step.state for step in steps][_DIRECTION_SLICES[direction]])


def _softmax(net: Network, states: list[np.ndarray]) -> np.ndarray:
    scores = net.outputs[0] @ states[0].T + net.outputs[1] @ states[1].T + net.bias
    scores = np.exp(scores - scores.max(axis=0))
    return scores / scores.sum(axis=0)


def predict_probabilities(net: Network, tokens: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities with shape (label, position, batch)."""
    states = [
        _concat_hidden_states(_forward_steps(net, direction, tokens), direction)
        for direction in (0, 1)
    ]
    return _softmax(net, states).reshape(-1, *tokens.shape)


def compute_gradients(net: Network, tokens: np.ndarray, labels: np.ndarray) -> Network:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per sequence."""
    steps = [list(_forward_steps(net, direction, tokens)) for direction in (0, 1)]
    states = [
        _concat_hidden_states(steps[direction], direction) for direction in (0, 1)
    ]
    grad_logits = _softmax(net, states)
    non_pad_mask = tokens.ravel() != PAD
    grad_logits[np.tile(labels, len(tokens)), np.arange(tokens.size)] -= 1
    grad_logits *= non_pad_mask / non_pad_mask.sum()

    grads = Network(*map(np.zeros_like, net))
    grads.bias[:] = grad_logits.sum(axis=1, keepdims=True)
    for direction, order in enumerate(_DIRECTION_SLICES):
        grads.outputs[direction] = grad_logits @ states[direction]
        grad_outputs = (grad_logits.T @ net.outputs[direction]).reshape(
            *tokens.shape, -1
        )[order]
        grad_inputs, grads.recurrent[direction] = _backpropagate(
            net.recurrent[direction], steps[direction], grad_outputs
        )
        flat_tokens = tokens[order].ravel()
        sort_indices = np.argsort(flat_tokens, kind="stable")
        unique_tokens, starts = np.unique(flat_tokens[sort_indices], return_index=True)
        grads.inputs[direction][:, unique_tokens] = np.add.reduceat(
            grad_inputs[:, sort_indices], starts, 1
        )
    return grads


def _backpropagate(
    recurrent_weights: np.ndarray, steps: list[_Step], grad_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the backward pass for one direction, returning input and recurrent weight gradients."""
    grad_inputs = []
    grad_weights = np.zeros_like(recurrent_weights)
    grad_next = 0
    for step, grad_output in zip(reversed(steps), grad_outputs[::-1]):
        (reset, update), grad_state = step.gates, grad_output + grad_next
        grad_candidate = grad_state * update * (1 - step.candidate**2)
        grad_update = grad_state * (step.candidate - step.previous)
        grad_input_proj = np.stack(
            [grad_candidate * step.recalled, grad_update, grad_candidate]
        )
        grad_input_proj[:_CANDIDATE] *= 2 * step.gates * (1 - step.gates)
        grad_hidden_proj = grad_input_proj.copy()
        grad_hidden_proj[_CANDIDATE] *= reset
        grad_inputs.append(grad_input_proj)
        grad_weights += step.previous.T @ grad_hidden_proj
        grad_next = grad_state * (1 - update) + (
            grad_hidden_proj @ recurrent_weights.swapaxes(1, 2)
        ).sum(axis=0)
    return np.concatenate(grad_inputs[::-1], axis=1), grad_weights


def train(
    net: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, using one (tokens, labels) batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in net] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for weights, grad, m, v in zip(
            net, compute_gradients(net, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
