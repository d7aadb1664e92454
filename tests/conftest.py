"""Shared fixtures for the Spark session, sample tables and an empty data lake."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfline.session import SETTINGS, build_session
from shelfline.sources.lake import Lake

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelfline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small DataFrames are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plain_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily unset the library's SQL settings to simulate a caller's default session."""
    library_settings = {
        name: value for name, value in SETTINGS.items() if spark.conf.isModifiable(name)
    }
    for name in library_settings:
        spark.conf.unset(name)
    yield
    for name, value in library_settings.items():
        spark.conf.set(name, value)
