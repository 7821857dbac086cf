"""Row-by-row reference implementations of the update rules in plain Python, used to verify the Spark plans."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.helpers import read_rows

Vector = list[float]
Update = Callable[[Sequence["Example"], Vector, Vector], tuple[Vector, Vector]]


class Example(NamedTuple):
    key: int
    x: Vector
    y: float
    row: dict


class TrainingStep(NamedTuple):
    step: int
    epoch: int
    block: int
    n_rows: int
    w: Vector
    memory: Vector


def is_vector(values: Sequence | None, width: int) -> bool:
    return (
        values is not None
        and len(values) == width
        and all(v is not None and math.isfinite(v) for v in values)
    )


def usable(candidates: Iterable[Example], width: int) -> list[Example]:
    """Return the valid examples, sorted by ascending key."""
    return sorted(
        (e for e in candidates if is_vector(e.x, width) and is_vector([e.y], 1)),
        key=lambda e: e.key,
    )


def as_points(rows: Iterable[dict]) -> list[Example]:
    return usable(
        (Example(r["point_id"], [r["x1"], r["x2"]], r["y"], r) for r in rows), 2
    )


@cache
def points(data: str) -> list[Example]:
    return as_points(read_rows(data, "flat_points"))


@cache
def pairs(data: str) -> list[Example]:
    return usable(
        (
            Example(r["pair_id"], r["features"], r["label"], r)
            for r in read_rows(data, "labelled_pairs")
        ),
        8,
    )


@cache
def wide(data: str) -> list[Example]:
    return usable(
        (
            Example(r["wide_id"], r["features"], r["label"], r)
            for r in read_rows(data, "wide_pairs")
        ),
        512,
    )


def records(data: str) -> list[Example]:
    parsed = []
    for row in read_rows(data, "raw_records"):
        fields = [field.strip(" ") for field in (row["raw_line"] or "").split(",")]
        if len(fields) == 3 and all(
            re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", f, re.ASCII)
            for f in fields
        ):
            x1, x2, y = map(float, fields)
            parsed.append(Example(row["record_id"], [x1, x2], y, row))
    return usable(parsed, 2)


def read_revenue_examples(data: str) -> list[Example]:
    values = [
        (row["l_extendedprice"], row["l_discount"])
        for row in read_rows(data, "lineitem")
    ]
    return [
        Example(0, [1.0, p / 1e5, 10 * d], p * (1 - d) / 1e5, {})
        for p, d in values
        if is_vector((p, d), 2)
    ]


def current_models(data: str) -> dict[int, dict]:
    valid_models = [
        row for row in read_rows(data, "source_models") if is_vector(row["weights"], 2)
    ]
    return {
        row["source_id"]: row
        for row in sorted(
            valid_models, key=lambda row: (row["saved_at"], row["model_id"])
        )
    }


def group_examples(
    examples: Iterable[Example], key_fn: Callable[[Example], Hashable]
) -> dict:
    """Group examples by ``key_fn`` in ascending key order, preserving order within groups and dropping None keys."""
    groups = defaultdict(list)
    for example in examples:
        groups[key_fn(example)].append(example)
    groups.pop(None, None)
    return dict(sorted(groups.items()))


def group_by_source(examples: Iterable[Example]) -> dict[int, list[Example]]:
    return group_examples(examples, lambda e: e.row["source_id"])


def sort_by_load_time(examples: Iterable[Example]) -> list[Example]:
    return sorted(examples, key=lambda e: (e.row["loaded_at"], e.key))


def dot(a: Vector, b: Vector) -> float:
    total = 0.0
    for p, q in zip(a, b, strict=True):
        total += p * q
    return total


def gradient(example: Example, w: Vector) -> Vector:
    loss_derivative = 2 * (dot(example.x, w) - example.y)
    return [loss_derivative * x for x in example.x]


def to_arrays(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([e.x for e in examples]), np.array([e.y for e in examples])


def gradients(examples: Sequence[Example], w: Vector) -> np.ndarray:
    x, y = to_arrays(examples)
    with np.errstate(all="ignore"):
        return 2 * (x @ w - y)[:, None] * x


def mse(examples: Sequence[Example], w: Vector) -> float | None:
    if not examples:
        return None
    x, y = to_arrays(examples)
    with np.errstate(all="ignore"):
        return float(np.mean((x @ w - y) ** 2))


def mean_step(rate: float = 1e-6, carry: bool = False) -> Update:
    def update(examples, w, m):
        with np.errstate(all="ignore"):
            m = (
                np.array(m if carry else 0.0) + gradients(examples, w).sum(axis=0)
            ) / len(examples)
            return (w - rate * m).tolist(), m.tolist()

    return update


def sgd(rate: float = 1e-6) -> Update:
    def update(examples, w, opt_state):
        for example in examples:
            w = [a - rate * g for a, g in zip(w, gradient(example, w))]
        return w, opt_state

    return update


def momentum(rate: float = 1e-6, beta: float = 0.9) -> Update:
    def update(examples, w, v):
        for example in examples:
            v = [beta * a + rate * g for a, g in zip(v, gradient(example, w))]
            w = [a - b for a, b in zip(w, v)]
        return w, v

    return update


def normalized(rate: float = 0.0025) -> Update:
    def update(examples, w, opt_state):
        for example in examples:
            g = gradient(example, w)
            scale = rate * (1 / math.sqrt(dot(g, g) + 1e-8))
            w = [a - b * scale for a, b in zip(w, g)]
        return w, opt_state

    return update


def adagrad(rate: float = 0.1) -> Update:
    def update(examples, w, h):
        for example in examples:
            g = gradient(example, w)
            h = [a + b * b for a, b in zip(h, g)]
            w = [a - rate * b / math.sqrt(c + 1e-8) for a, b, c in zip(w, g, h)]
        return w, h

    return update


def visits(
    examples: Sequence[Example],
    update: Update,
    epochs: int = 3,
    n_blocks: int = 10,
    w: Vector | None = None,
    opt_state: Vector | None = None,
) -> list[TrainingStep]:
    """Train on the blocks sequentially and return the state after each block of each epoch."""
    zeros = [0.0] * len(examples[0].x)
    w = w or zeros
    opt_state = opt_state or zeros
    history = []
    blocks = group_examples(examples, lambda e: e.key % n_blocks)
    for epoch in range(1, epochs + 1):
        for block in range(n_blocks):
            if block in blocks:
                w, opt_state = update(blocks[block], w, opt_state)
            history.append(
                TrainingStep(
                    len(history) + 1,
                    epoch,
                    block,
                    len(blocks.get(block, ())),
                    w,
                    opt_state,
                )
            )
    return history


def batch(
    examples: Sequence[Example],
    rate: float = 1e-6,
    epochs: int = 10,
    carry: bool = False,
    w=None,
):
    return visits(examples, mean_step(rate, carry), epochs, n_blocks=1, w=w)


def averaged(
    examples: Sequence[Example],
    update: Update,
    block_id_fn: Callable[[int], int],
    epochs: int = 3,
) -> list:
    """Train with model averaging and return ``(epoch, block count, mean weights, mean optimizer state)`` per epoch."""
    blocks = list(group_examples(examples, lambda e: block_id_fn(e.key)).values())
    w = opt_state = [0.0] * len(examples[0].x)
    history = []
    for epoch in range(1, epochs + 1):
        states = [update(block, w, opt_state) for block in blocks]
        w, opt_state = np.average(
            states, axis=0, weights=[len(block) for block in blocks]
        ).tolist()
        history.append((epoch, len(blocks), w, opt_state))
    return history


def train_online(examples: Sequence[Example], w: Vector) -> tuple[Vector, float]:
    """Return the weights after one SGD pass and the MSE of the predictions made before each update."""
    total = 0.0
    for example in examples:
        error = dot(example.x, w) - example.y
        total += error * error
        w = [a - 1e-6 * 2 * error * x for a, x in zip(w, example.x)]
    return w, total / len(examples)


def enumerate_coords(*vectors: Sequence) -> list[tuple]:
    """Return ``(coord, element of each vector)`` tuples with 1-based coordinates."""
    return [
        (j, *values) for j, values in enumerate(zip(*vectors, strict=True), start=1)
    ]


def finite_or_none(values: Sequence[float]) -> list[float | None]:
    return list(values) if all(map(math.isfinite, values)) else [None] * len(values)


def assert_sampled_steps(
    examples: Sequence[Example],
    weights: Sequence[Vector],
    draws: Sequence[float],
    sigmas: float = 7,
) -> None:
    """Assert that each of 30 steps at learning rate 1e-6 follows its block's mean gradient, within sampling error."""
    assert len(weights) == len(draws) == 30
    blocks = group_examples(examples, lambda e: e.key % 10)
    prev_w = np.zeros(len(weights[0]))
    for step, (w, n_draws) in enumerate(zip(np.array(weights), draws)):
        if n_draws:
            g = gradients(blocks[step % 10], prev_w)
            tolerance = sigmas * g.std(axis=0) / math.sqrt(n_draws) + 1e-8
            assert (np.abs((prev_w - w) / 1e-6 - g.mean(axis=0)) <= tolerance).all()
        else:
            assert (w == prev_w).all()
        prev_w = w
