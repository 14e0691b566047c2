"""A bidirectional GRU (Cho et al., 2014) with attention pooling, trained by backpropagation."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidemark.llm.kernels.logistic import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. Per direction, ``input`` and ``state`` stack the update, reset and candidate rows."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "query": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: values.astype(np.float32)
        for name, values in (weights | {"bias": np.zeros(1)}).items()
    }


def logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return one logit per window. ``inputs`` has shape (steps, windows, features); one feature should be constant."""
    return (
        weights["output"]
        @ _attention_pool(
            weights, _compute_hidden_states(weights, inputs, lambda step: None)
        )[1]
        + weights["bias"]
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the weights and the inputs."""
    step_cache: list[tuple] = []
    states = _compute_hidden_states(weights, inputs, step_cache.append)
    attention, pooled = _attention_pool(weights, states)
    d_logits = (
        sigmoid(weights["output"] @ pooled + weights["bias"])
        - labels.astype(inputs.dtype)
    ) / len(labels)
    d_scores = (
        attention * (weights["output"] @ states - weights["output"] @ pooled) * d_logits
    )
    d_states = (attention * d_logits)[:, None] * weights["output"][:, None]
    d_states += d_scores[:, None] * weights["query"][:, None]
    d_states = d_states.reshape(len(inputs), 2, -1, len(labels))
    gradients = {
        "input": np.zeros_like(weights["input"]),
        "state": np.zeros_like(weights["state"]),
        "query": np.einsum("thb,tb->h", states, d_scores),
        "output": pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = np.zeros_like(inputs)
    d_recurrent = np.zeros_like(d_states[0])
    for (
        direction,
        t,
        prev_state,
        update,
        reset,
        candidate_state_proj,
        candidate,
    ) in reversed(step_cache):
        d_state = d_states[t, direction] + d_recurrent[direction]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
        gradients["input"][direction] += d_input_proj @ inputs[t]
        gradients["state"][direction] += d_state_proj @ prev_state.T
        d_inputs[t] += d_input_proj.T @ weights["input"][direction]
        d_recurrent[direction] = (
            d_state * (1 - update) + weights["state"][direction].T @ d_state_proj
        )
    return gradients, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-7)
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, on_step: Callable[[tuple], None]
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (steps, 2 * hidden_size, windows)."""
    (seq_len, batch_size, _), hidden_size = inputs.shape, weights["state"].shape[-1]
    states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
    for direction, timesteps in enumerate((range(seq_len), range(seq_len - 1, -1, -1))):
        state = np.zeros((hidden_size, batch_size), inputs.dtype)
        for t in timesteps:
            input_proj = weights["input"][direction] @ inputs[t].T
            state_proj = weights["state"][direction] @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            on_step(
                (
                    direction,
                    t,
                    state,
                    update,
                    reset,
                    state_proj[-hidden_size:],
                    candidate,
                )
            )
            state = np.add(
                state, update * (candidate - state), out=states[t, direction]
            )
    return states.reshape(seq_len, 2 * hidden_size, batch_size)


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight of each step and the weighted average of the states."""
    scores = weights["query"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("thb,tb->hb", states, attention)
