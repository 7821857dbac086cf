"""Gradient descent steps as affine maps.

The squared-error gradient is linear in the weights, so an SGD step, with or without momentum, maps
the state ``s`` (weights, then velocity) to ``A @ s + c``, where ``A`` and ``c`` depend only on the
example. A run of steps composes into another affine map. Tasks can therefore process their partition
of the training order without waiting for its input state, and the maps match the row-by-row loop,
up to rounding error, for any initial state and any number of epochs.

A map is stored as the augmented matrix ``[A | c]``. Every function also accepts stacks of maps.
"""

from __future__ import annotations

import numpy as np

from slopewise.plans.runs import Runs

PANEL_ROWS = 128
"""Number of high-dimensional rows composed into a map per matrix product."""


def identity(size: int) -> np.ndarray:
    """Return the identity map for states of length ``size``."""
    return np.eye(size, size + 1)


def apply(maps: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Compute ``A @ s + c``. Zero entries in the state contribute zero, even where ``A`` has overflowed."""
    with np.errstate(all="ignore"):
        products = maps[..., :-1] @ states[..., None]
        if np.isnan(products).any():
            products = (
                np.where(states[..., None, :] == 0, 0.0, maps[..., :-1])
                @ states[..., None]
            )
        return products[..., 0] + maps[..., -1]


def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the map that applies ``first``, then ``second``."""
    with np.errstate(all="ignore"):
        composed = second[..., :-1] @ first
    composed[..., -1] = apply(second, first[..., -1])
    return composed


def apply_repeatedly(maps: np.ndarray, states: np.ndarray, times: int) -> np.ndarray:
    """Apply the maps to the states ``times`` times, using repeated squaring to keep large counts cheap."""
    while times > states.shape[-1]:
        if times % 2:
            states = apply(maps, states)
        maps, times = compose(maps, maps), times // 2
    for _ in range(times):
        states = apply(maps, states)
    return states


def compute_lane_maps(
    lanes: Runs, rate: float, beta: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the update map of each short run (lane), and each row's error just before its update.

    Updates are applied to the identity map instead of a concrete state, so the errors are also
    affine functions of their run's initial state. ``beta`` is None for SGD without momentum.
    """
    width = lanes.width
    size = width if beta is None else 2 * width
    maps = np.repeat(identity(size)[:, :, None], len(lanes), axis=2)
    errors = np.zeros((lanes.lengths.max(), size + 1, len(lanes)))
    for position, rows in enumerate(lanes.abreast()):
        features = rows[:-1]
        label = rows[-1]
        n_lanes = rows.shape[1]
        weights = maps[:width, :, :n_lanes]
        velocity = maps[width:, :, :n_lanes]
        error = np.einsum(
            "jl,jkl->kl", features, weights, out=errors[position, :, :n_lanes]
        )
        error[-1] -= label
        update = (2 * rate * features)[:, None] * error
        if beta is not None:
            velocity *= beta
            velocity += update
            update = velocity
        weights -= update
    original_order = np.argsort(lanes.longest_first)
    return (
        maps.transpose(2, 0, 1)[original_order],
        errors.transpose(2, 0, 1)[original_order],
    )


def compute_panel_map(
    rows: np.ndarray, rate: float, beta: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the equivalent of ``compute_lane_maps`` for one run of high-dimensional rows, using matrix products.

    Within a panel, row ``t`` depends on an earlier row ``s`` only through ``x_t @ x_s`` times the
    cumulative momentum decay over ``t - s`` steps, so one triangular solve gives all of the panel's errors.
    """
    width = rows.shape[1] - 1
    composed = identity(width if beta is None else 2 * width)
    weights = composed[:width]
    velocity = composed[width:]
    decay = (beta or 0.0) ** np.arange(PANEL_ROWS + 1)
    decay_sums = np.cumsum(decay) - decay
    errors = []
    for panel in np.split(rows, range(PANEL_ROWS, len(rows), PANEL_ROWS)):
        features, n_rows = panel[:, :-1], len(panel)
        position = np.arange(n_rows)
        scaled_features = 2 * rate * features.T
        error = features @ weights
        error[:, -1] -= panel[:, -1]
        if beta is not None:
            error -= beta * decay_sums[position, None] * (features @ velocity)
        coefficients = (features @ scaled_features) * decay_sums[
            np.maximum(position[:, None] - position, 0)
        ]
        for t in range(1, n_rows):
            error[t] -= coefficients[t, :t] @ error[:t]
        weights -= (scaled_features * decay_sums[n_rows - position]) @ error
        if beta is not None:
            weights -= beta * decay_sums[n_rows] * velocity
            velocity *= decay[n_rows]
            velocity += (scaled_features * decay[n_rows - 1 - position]) @ error
        errors.append(error)
    return composed, np.concatenate(errors)
