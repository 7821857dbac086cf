"""Shared SparkSession and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slopewise.operators import configured_runs, scoring, training
from slopewise.plans import joins, parareal, pieces, relay, runs
from tests.awkward import START, write_edge_case_tables
from tests.helpers import add_file, session_settings

EDGE_CASES = "awkward"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default=f"sf0.001,{EDGE_CASES}",
        help=f"the folders of TEST_DATA_DIR to run the jobs on, or '{EDGE_CASES}' for tables that the tests build",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        # Retry a failed task once to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp(EDGE_CASES)
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def unusable_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with valid run settings and start states but no valid examples."""
    data_dir = tmp_path_factory.mktemp("unusable")
    add_file(
        data_dir, "flat_points", [{"point_id": 1, "source_id": 1, "loaded_at": START}]
    )
    add_file(data_dir, "labelled_pairs", [{"pair_id": 1, "source_id": 1}])
    add_file(data_dir, "wide_pairs", [])
    add_file(data_dir, "raw_records", [{"record_id": 1, "file_name": "a.csv"}])
    add_file(data_dir, "source_models", [])
    add_file(data_dir, "lineitem", [{"l_orderkey": 1}])
    add_file(data_dir, "orders", [])
    add_file(data_dir, "start_states", [{"state_id": 1, "weights": [0.0] * 8}])
    add_file(
        data_dir,
        "run_settings",
        [{"run_id": 1, "optimizer": "sgd", "learning_rate": 1e-6, "epochs": 1}],
    )
    return str(data_dir)


@pytest.fixture
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower size thresholds and disable automatic broadcast joins so small tables are partitioned like large ones."""
    monkeypatch.setattr(runs, "MIN_BATCH_BYTES", 1)
    monkeypatch.setattr(pieces, "MERGE_BYTES", 300)
    monkeypatch.setattr(relay, "SHORT_VALUES", 600)
    monkeypatch.setattr(relay, "LEG_VALUES", 600)
    monkeypatch.setattr(parareal, "STRETCHES_PER_TASK", 10)
    monkeypatch.setattr(parareal, "CHUNK_ROWS", 16)
    monkeypatch.setattr(joins, "PAGE_VERSIONS", 4)
    monkeypatch.setattr(joins, "PAGES_PER_TASK", 5)
    monkeypatch.setattr(scoring, "CANDIDATES_PER_PASS", 3)
    monkeypatch.setattr(configured_runs, "RUNS_PER_PASS", 10)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def no_relay(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if training tries to process an entire table sequentially."""
    monkeypatch.delattr(training, "block_relay")


@pytest.fixture
def data(request: pytest.FixtureRequest) -> str:
    """Return a data directory. The edge-case tables also enable the ``as_if_large`` fixture."""
    if request.param != EDGE_CASES:
        return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
