"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Arrays have time as the first axis and the batch of windows as the last, so each time step is a few
operations on contiguous memory. Both directions run together, the second on reversed input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Each direction's gate rows are update, reset, then candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "from_input": sample_normal(2, 3 * hidden_size, input_size),
        "from_state": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return one logit per window of ``inputs`` (time, window, feature) and a backward function.

    ``lengths`` holds each window's unpadded length. The backward function requires ``learning``
    to be true, and computes the weight and input gradients from the logit gradients.
    """
    num_steps, batch_size, _ = inputs.shape
    hidden_size = weights["from_state"].shape[2]
    gate_rows = slice(0, 2 * hidden_size)
    candidate_rows = slice(2 * hidden_size, None)
    mask = np.arange(num_steps)[:, None] < lengths
    bidir_mask = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
    bidir_inputs = _stack_bidirectional(inputs)

    states = np.zeros((num_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(num_steps):
        h_prev = states[step]
        input_proj = weights["from_input"] @ bidir_inputs[step].mT
        input_proj += weights["gate_bias"]
        state_proj = weights["from_state"] @ h_prev
        gates = sigmoid(input_proj[:, gate_rows] + state_proj[:, gate_rows])
        update, reset = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, candidate_rows] + reset * state_proj[:, candidate_rows]
        )
        np.multiply(
            h_prev + update * (candidate - h_prev),
            bidir_mask[step],
            out=states[step + 1],
        )
        if learning:
            activations.append(
                (update, reset, candidate, state_proj[:, candidate_rows])
            )

    outputs = np.concatenate((states[1:, 0], states[:0:-1, 1]), axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attn_weights = np.exp(scores - scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    values = weights["output"] @ outputs
    pooled = (attn_weights * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attn_weights * d_logits
        d_scores = d_values * (values - pooled)
        d_outputs = weights["output"][:, None] * d_values[:, None]
        d_outputs += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack(
            (d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]), axis=1
        )

        d_input_proj = np.empty(
            (num_steps, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step in reversed(range(num_steps)):
            update, reset, candidate, state_proj = activations[step]
            d_state = (d_state + d_states[step]) * bidir_mask[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            np.concatenate(
                (d_update, d_reset, d_candidate), axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                (d_update, d_reset, d_candidate * reset), axis=1, out=d_state_proj[step]
            )
            d_state = (
                d_state * (1 - update) + weights["from_state"].mT @ d_state_proj[step]
            )

        d_inputs = d_input_proj.mT @ weights["from_input"]
        gradients = {
            "from_input": (d_input_proj @ bidir_inputs).sum(axis=0),
            "from_state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("thw,tw->h", outputs, d_scores),
            "output": np.einsum("thw,tw->h", outputs, d_values),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack((values, values[::-1]), axis=1)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the weights using bias-corrected moment estimates of the gradients."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps))
            self._weights[name] -= learning_rate * mean / (rms + 1e-6)
