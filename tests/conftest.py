"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from landfall.plans.cleaning.jobs import clean_shipments
from landfall.plans.ports.jobs import port_summary
from landfall.plans.statistics.jobs import build_statistics
from landfall.session import build_session
from landfall.sources.schemas import INPUT_SCHEMAS
from tests import samples

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("messy"), **samples.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse(spark, medium_data, tmp_path_factory) -> str:
    """Build a data folder with the medium inputs plus the port summary, clean shipments and statistics."""
    folder = tmp_path_factory.mktemp("warehouse")
    for table in INPUT_SCHEMAS:
        (folder / f"{table}.parquet").symlink_to(Path(medium_data, f"{table}.parquet"))
    port_summary(spark, str(folder), f"{folder}/port_summary")
    clean_shipments(spark, str(folder), f"{folder}/clean_shipments")
    build_statistics(spark, str(folder), f"{folder}/statistics")
    return str(folder)


@pytest.fixture(scope="module")
def pool() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool for running small Spark jobs concurrently, since they mostly wait between stages."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def no_broadcast(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
