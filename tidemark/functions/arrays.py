"""Arithmetic on arrays of doubles, used on series and model coefficients."""

from __future__ import annotations

EMPTY_DOUBLE_ARRAY = "CAST(array() AS ARRAY<DOUBLE>)"


def array_sum(values: str) -> str:
    """Return the sum of the elements, or 0 for an empty array."""
    return f"aggregate({values}, 0D, (subtotal, addend) -> subtotal + addend)"


def array_mean(values: str) -> str:
    """Return the mean of the elements, or null for an empty array."""
    return f"try_divide({array_sum(values)}, size({values}))"


def dot(weights: str, values: str) -> str:
    """Return the dot product, zero-padding ``values`` if it is shorter than ``weights``."""
    return array_sum(
        f"transform({weights}, (weight, place) -> weight * coalesce(get({values}, place), 0D))"
    )


def linear_recurrence(weights: str, history: str, inputs: str) -> str:
    """Compute the sequence ``y[t] = inputs[t] + weights[0] * y[t-1] + weights[1] * y[t-2] + ...``.

    ``history`` holds the values of ``y`` before the first input, newest first.
    """
    merge_lambda = (
        f"(past, impulse) -> array_prepend(past, impulse + {dot(weights, 'past')})"
    )
    finish_lambda = f"past -> reverse(slice(past, 1, size(past) - size({history})))"
    return f"aggregate({inputs}, CAST({history} AS ARRAY<DOUBLE>), {merge_lambda}, {finish_lambda})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. The value is evaluated once, even if a lambda in ``body`` uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"
