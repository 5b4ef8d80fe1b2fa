"""Shared pytest fixtures for the local SparkSession and test data directories."""

import os
import sys
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tiermap.session import SETTINGS, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The suite runs thousands of tiny jobs, so runtime is dominated by compilation and chmod calls, not data volume.
    java_options = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
    if sys.platform == "linux":
        java_options.append("-Djdk.lang.Process.launchMechanism=VFORK")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Disable the TTL: it cannot be unset at runtime, and cache expiry would mask stale tables in slow tests.
        "spark.sql.metadataCacheTTLSeconds": "-1",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("tiermap-tests", settings)


@pytest.fixture(scope="session")
def plain_spark(spark):
    """Simulate a user-provided session with Spark defaults instead of library settings, and an unusual time zone."""
    session = spark.newSession()
    for name in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(name)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
