"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from starsift.jobs.artifacts import ArtifactStore
from starsift.plans import sizing
from starsift.session import build_session
from tests.awkward import write_edge_case_dataset

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The suite runs thousands of jobs too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return the path of a dataset large enough for meaningful held-out accuracy."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """Return the path of a dataset whose row count exceeds the sample size."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    return write_edge_case_dataset(small_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(spark, tmp_path):
    return ArtifactStore(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-scale plans on small inputs: no broadcast joins, many partitions and batches."""
    monkeypatch.setattr(sizing, "BYTES_PER_BUSY_CORE", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
