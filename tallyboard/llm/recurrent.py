"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). Both directions are computed together along a leading axis
of size two. The window (batch) axis is last, so every operation works on long contiguous rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Rows of `input`, `state` and `bias` are ordered update gate, reset gate, candidate."""

    def sample_normal(num_rows: int, num_cols: int) -> np.ndarray:
        return rng.normal(0, num_cols**-0.5, (2, num_rows, num_cols)).astype(np.float32)

    return {
        "input": sample_normal(3 * hidden_size, num_features),
        "state": sample_normal(3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "heads": sample_normal(2, hidden_size) / 2,
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the logit of each window. Steps where `mask` (steps, windows) is false get zero attention weight.

    Each hidden state is projected to an attention score and a value. Pooling the values is equivalent to
    pooling the states and then applying the output layer, but avoids storing the states.
    """
    hidden_size = weights["state"].shape[2]
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    outputs = np.empty((len(inputs), 2, 2, inputs.shape[2]), inputs.dtype)
    for step in range(len(inputs)):
        step_input = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_input + weights["bias"]
        state_proj = weights["state"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :]
            + gates[:, hidden_size:] * state_proj[:, 2 * hidden_size :]
        )
        prev_state = state
        state = candidate + gates[:, :hidden_size] * (state - candidate)
        np.matmul(weights["heads"], state, out=outputs[step])
        if cache is not None:
            cache.append(
                (
                    step_input,
                    prev_state,
                    gates,
                    state_proj[:, 2 * hidden_size :],
                    candidate,
                    state,
                )
            )

    scores, values = (outputs[:, 0] + outputs[::-1, 1]).transpose(1, 0, 2)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)
    if cache is not None:
        cache.append(np.stack([attention * (values - pooled), attention], axis=1))
    return pooled + weights["offset"]


def backward(
    weights: Weights, cache: list, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the loss gradients for the weights and inputs, given the `forward` cache and the logit gradients."""
    hidden_size = weights["state"].shape[2]
    num_steps = len(cache) - 1
    d_outputs = cache[-1] * d_logits
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["offset"] += d_logits.sum()
    d_inputs = np.zeros(
        (num_steps, weights["input"].shape[2], len(d_logits)), d_logits.dtype
    )
    d_state = 0
    for step in reversed(range(num_steps)):
        step_input, prev_state, gates, state_proj, candidate, state = cache[step]
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        d_heads = d_outputs[[step, -1 - step]]
        d_state = d_state + weights["heads"].mT @ d_heads
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = (
            np.concatenate(
                [d_state * (prev_state - candidate), d_candidate * state_proj], 1
            )
            * gates
            * (1 - gates)
        )
        d_input_proj = np.concatenate([d_gates, d_candidate], 1)
        d_state_proj = np.concatenate([d_gates, d_candidate * reset], 1)
        gradients["heads"] += d_heads @ state.mT
        gradients["input"] += d_input_proj @ step_input.mT
        gradients["state"] += d_state_proj @ prev_state.mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_input_fwd, d_input_bwd = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_input_fwd
        d_inputs[-1 - step] += d_input_bwd
        d_state = d_state * update + weights["state"].mT @ d_state_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
