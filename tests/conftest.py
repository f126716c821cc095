"""A local Spark session shared by all tests, and the input datasets for end-to-end job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rooftree.session import build_session
from rooftree.sources.lake import Lake
from tests.support.awkward import write_awkward_tables, write_tables

SYNTHETIC_TABLE_WRITERS = {"awkward": write_awkward_tables, "empty": write_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run whole jobs on this folder of tables, absolute or below TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "feed" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or [
            "sf0.01",
            *SYNTHETIC_TABLE_WRITERS,
        ]
        metafunc.parametrize("feed", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Many clusters have no UTF-8 locale, so results must not depend on one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        # Some tests trigger far more worker failures than a real cluster would see.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
