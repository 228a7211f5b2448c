"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanhouse import ParquetStore, build_session
from spanhouse.operators.skew import MIN_SLICE_ROWS
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import setting


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving to catch code that assumes UTC."""
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def larger_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def largest_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(generate_edge_case_tables(seed=1), sample_dir, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(sample_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(
        {name: [] for name in generate_edge_case_tables(seed=1)}, sample_dir, data_dir
    )
    return data_dir


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise skew handling."""
    with setting(spark, MIN_SLICE_ROWS, "5"):
        yield
