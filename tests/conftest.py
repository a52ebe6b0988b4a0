"""Shared fixtures for the Spark session and raw table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests.awkward import generate_dirty_tables
from tests.rows import write_tables
from tillbook.jobs.warehouse import Warehouse
from tillbook.session import session_builder

CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Each example runs a Spark job over many generated values, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Spark session with a time zone far from UTC, so every test also checks time zone independence."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Skipping checksum files and shell-based renames makes I/O on small local files much faster.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_MANAGER)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Directory of dirty raw tables spanning more than two lookback windows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_dirty_tables(days=420, seed=1)
    )


@pytest.fixture(scope="session")
def awkward_weeks(tmp_path_factory) -> str:
    """Directory of dirty raw tables spanning nine weeks, for jobs that write daily partitions."""
    return write_tables(
        tmp_path_factory.mktemp("awkward_weeks"), generate_dirty_tables(days=63, seed=2)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.in_scratch(spark)
