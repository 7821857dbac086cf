"""Small tables of edge cases for the job tests. All data is synthetic.

IDs are negative, sparse and too large for a double to represent exactly; block 4 is empty; a third
of the rows are duplicates of one row; rows and model versions are skewed towards one source; many
load timestamps tie; columns contain nulls and non-finite values; and each table is shuffled across
several files.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.helpers import add_file

NOT_FINITE = (None, math.nan, math.inf, -math.inf)
START = datetime(2025, 3, 3, 22, tzinfo=UTC)
SKEWED_SOURCE_ID = -7
SOURCES = (SKEWED_SOURCE_ID,) * 5 + (None, None, 1, 2, 3, 2**62)

# Deliberately malformed lines, plus a few that look malformed but are valid.
EDGE_CASE_LINES = (
    *(
        None,
        "",
        "   ",
        "\t",
        "x1,x2,y",
        "1,2",
        "1,2,3,",
        ",,",
        "1;2;3",
        '"1","2","3"',
        "1,2,3\n",
        "1,2,3\r",
    ),
    *(
        "1,\t2,3",
        "1, 2,3",
        "１,2,3",
        "NaN,1,2",
        "n/a,1,2",
        "1e999,1,2",
        "1,2,-1e999",
        "1.5d,2,3",
    ),
    *(
        ".5,1,2",
        "5.,1,2",
        "1 2,3,4",
        "--1,2,3",
        "0x10,1,2",
        "1_0,1,2",
        "9" * 400 + ",1,2",
        "1,2,3" * 1000,
    ),
    *(
        " +001.50 , -2E+1 ,3e-999 ",
        "-0,0,0",
        "0." + "1" * 500 + ",1,2",
        "0e999999999999,1,2",
    ),
)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "flat_points": _generate_points(rng),
        "labelled_pairs": _generate_pairs(rng, "pair_id", 8, 130),
        "wide_pairs": _generate_pairs(rng, "wide_id", 512, 40),
        "raw_records": _generate_records(rng),
        "vector_operands": _generate_operands(rng),
        "source_models": _generate_models(rng),
        "start_states": _generate_states(rng),
        "run_settings": _generate_settings(),
        "lineitem": _generate_line_items(rng),
        "orders": [
            {"o_orderkey": key, "o_custkey": key % 17 or None} for key in range(-3, 200)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_file(data_dir, name, rows[part::3])
        add_file(data_dir, name, [])


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    ids = [
        -(2**63),
        2**63 - 1,
        2**53 + 1,
        2**53,
        -1,
        0,
        -1000,
        -1001,
        *rng.sample(range(-2500, 2500), 2 * count),
    ]
    return [key for key in dict.fromkeys(ids) if key % 10 != 4][:count]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[9]] * (len(rows) * 6 // 10)
    )


def _generate_points(rng: random.Random) -> list[dict]:
    rows = []
    for key in _generate_ids(rng, 360):
        x1 = rng.uniform(0, 400)
        x2 = x1 + rng.gauss(5, 30)
        loaded_at = START + timedelta(minutes=50 * rng.randrange(80))
        rows.append(
            {
                "point_id": key,
                "source_id": rng.choice(SOURCES),
                "observed_at": loaded_at
                - timedelta(minutes=10 * rng.randrange(-3, 200)),
                "loaded_at": loaded_at,
                "x1": x1,
                "x2": x2,
                "y": 1.5 * x1 + 2 * x2 + rng.gauss(0, 20),
            }
        )
    rows[9]["source_id"] = SKEWED_SOURCE_ID
    overrides = [
        {column: value} for column in ("x1", "x2", "y") for value in NOT_FINITE
    ]
    overrides += [{"observed_at": None}] * 3 + [
        {"observed_at": datetime(1969, 12, 31, 23, 59, 59, 5, UTC)}
    ]
    overrides += [{"x1": 0.0, "x2": -0.0}, {"x1": 990.0, "x2": 995.0}, {"y": -3000.0}]
    overrides += [
        {"source_id": 11},
        {"source_id": 12, "y": None},
        {"source_id": 13, "x1": 0.0, "x2": 0.0},
    ]
    for row, override in zip(rows[20:], overrides):
        row.update(override)
    return _with_duplicates(rng, rows)


def _generate_pairs(
    rng: random.Random, key_column: str, width: int, count: int
) -> list[dict]:
    scales = [
        rng.choice((1, 10, 100)) * (8 / width) ** 0.5 for _ in range(width - 1)
    ] + [0.0]
    true_weights = [rng.gauss(0, 1) for _ in range(width)]
    rows = []
    for key in _generate_ids(rng, count):
        features = [scale * rng.gauss(0.5, 1) for scale in scales]
        label = math.sumprod(features, true_weights) + rng.gauss(0, 5)
        rows.append(
            {
                key_column: key,
                "source_id": rng.choice(SOURCES),
                "features": features,
                "label": label,
            }
        )
    vectors = [
        None,
        [],
        [1.0] * (width - 1),
        [1.0] * (width + 1),
        [0.0] * width,
        [None],
    ]
    vectors += [[1.0] * (width - 1) + [value] for value in NOT_FINITE]
    overrides = [{"features": vector} for vector in vectors] + [
        {"label": value} for value in NOT_FINITE
    ]
    for row, override in zip(
        rows[10:], [*overrides, {"features": None, "label": None}]
    ):
        row.update(override)
    return _with_duplicates(rng, rows)


def _generate_records(rng: random.Random) -> list[dict]:
    features = ((rng.uniform(0, 300), rng.uniform(0, 300)) for _ in range(250))
    lines = [
        *EDGE_CASE_LINES,
        *(
            f"{x1:.2f}, {x2:.3e},{3 * x1 + 2 * x2 + rng.gauss(0, 9)}"
            for x1, x2 in features
        ),
    ]
    lines += ["10,20,70"] * 140
    file_names = ("a.csv", "A.csv", "a.csv ", "relevé.csv", "relevé.csv", "")
    return [
        {"record_id": key, "file_name": rng.choice(file_names), "raw_line": line}
        for key, line in zip(_generate_ids(rng, len(lines)), lines, strict=True)
    ]


def _generate_operands(rng: random.Random) -> list[dict]:
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1e-9, -2e-9],
        [1e200, 1e200],
        [3.0, 4.0],
        [1e16, 1.0, -1e16],
    ]
    vectors += [[1.0, 2.0, value] for value in NOT_FINITE] + [
        [rng.gauss(0, 9) for _ in range(3000)]
    ]
    pairs = [(left, right) for left in vectors for right in vectors]
    factors = (*NOT_FINITE, -0.0, 2.5, 1e300)
    return [
        {
            "operand_id": i - 50,
            "left_vec": left,
            "right_vec": right,
            "factor": factors[i % len(factors)],
        }
        for i, (left, right) in enumerate(pairs)
    ]


def _generate_invalid_vectors(width: int) -> list[list | None]:
    return [
        None,
        [],
        [0.5] * (width + 1),
        *([0.5] * (width - 1) + [value] for value in NOT_FINITE),
    ]


def _generate_models(rng: random.Random) -> list[dict]:
    rows = [
        {
            "model_id": key,
            "source_id": rng.choice((SKEWED_SOURCE_ID,) * 8 + (1, 2, 2**62, 99)),
            "saved_at": START + timedelta(minutes=100 * rng.randrange(-5, 25)),
            "weights": [rng.gauss(1.5, 0.3), rng.gauss(2, 0.3)],
            "velocity": rng.choice(
                [[rng.gauss(0, 0.01), rng.gauss(0, 0.01)]] * 14
                + _generate_invalid_vectors(2)
            ),
        }
        for key in _generate_ids(rng, 70)
    ]
    for row, weights in zip(rows, _generate_invalid_vectors(2) * 2):
        row.update(weights=weights, saved_at=row["saved_at"] + timedelta(days=1))
    rows[0]["source_id"] = 3
    rows[-1].update(source_id=2, saved_at=START + timedelta(days=30))
    rows[-2].update(
        source_id=11, saved_at=START - timedelta(days=9), weights=[1e308, 1e308]
    )
    return rows


def _generate_states(rng: random.Random) -> list[dict]:
    valid_weights = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    weights = [
        *valid_weights,
        valid_weights[0],
        valid_weights[0],
        [0.0] * 8,
        [-0.0] * 8,
        *_generate_invalid_vectors(8),
    ]
    velocities = [[0.01] * 8, [-0.02] * 8, *_generate_invalid_vectors(8)] * 2
    return [
        {"state_id": i - 3, "weights": w, "velocity": v}
        for i, (w, v) in enumerate(zip(weights, velocities))
    ]


def _generate_settings() -> list[dict]:
    runs = [
        (" BaTch  ", 1e-6, math.nan, 25),
        ("block_batch", 2e-6, 7.0, 3),
        ("sgd", 1e-6, None, 3),
        ("sgd", 1e-6, None, 3),
        ("SGD", 1e-8, 0.9, 7),
        ("momentum", 1e-7, 0.0, 1),
        ("momentum", 1e-7, 0.95, 6),
        *(
            (name, 0.01, 0.9, 40)
            for name in ("batch", "block_batch", "sgd", "momentum")
        ),
        ("batch", 1e-4, None, 9),
        ("sgd", 1e300, None, 1),
        *(
            (name, 1e-6, None, 3)
            for name in (None, "", "\tsgd", "s gd", "blocK_batch", "adagrad")
        ),
        *(("sgd", rate, None, 3) for rate in (*NOT_FINITE, 0.0, -1e-6)),
        *(("momentum", 1e-6, beta, 3) for beta in (None, math.nan, 1.0, -0.1)),
        *(("batch", 1e-6, None, epochs) for epochs in (None, 0, -1)),
    ]
    columns = ("optimizer", "learning_rate", "beta", "epochs")
    return [{"run_id": i - 5, **dict(zip(columns, run))} for i, run in enumerate(runs)]


def _generate_line_items(rng: random.Random) -> list[dict]:
    rows = [
        {
            "l_orderkey": i // 4,
            "l_extendedprice": rng.uniform(900, 105_000),
            "l_discount": rng.randrange(11) / 100,
        }
        | {
            "l_partkey": (None, 0, -(2**63), i % 50)[min(i % 9, 3)],
            "l_suppkey": i % 7 or None,
        }
        for i in range(900)
    ]
    overrides = [
        {column: value}
        for column in ("l_extendedprice", "l_discount")
        for value in NOT_FINITE
    ]
    for row, override in zip(rows[20:], overrides):
        row.update(override)
    return _with_duplicates(rng, rows)
