"""Training exceptions and validation helpers."""

from __future__ import annotations

import math

import numpy as np
from numpy.typing import ArrayLike


class NoExamplesError(ValueError):
    """Raised when there are no valid examples for training or evaluation."""

    def __init__(self, message: str = "the input has no usable examples") -> None:
        super().__init__(message)


class DivergedError(ArithmeticError):
    """Raised when training produces NaN or infinite weights, usually because the learning rate is too high."""


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is positive and finite."""
    if not 0 < value < math.inf:
        raise ValueError(f"{name} must be positive and finite, not {value!r}")


def require_finite(weights: ArrayLike, context: str) -> None:
    """Raise ``DivergedError``, with ``context`` in the message, if any weight is NaN or infinite."""
    if not np.isfinite(weights).all():
        raise DivergedError(
            f"the weights are not finite after {context}; try a lower rate"
        )
