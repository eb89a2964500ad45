"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from daybook.session import build_session
from tests import shop
from tests.settings import large_data_paths, session_option


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets session options for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_option(spark, name, value)
        )


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor, such as ``sf0.001``, to its data directory."""
    root_dir = os.environ.get("TEST_DATA_DIR")
    if not root_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(root_dir, scale_factor)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small shop dataset of mostly dirty or edge-case rows and return its directory."""
    return shop.write_tables(
        tmp_path_factory.mktemp("messy"), **shop.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return shop.write_tables(tmp_path_factory.mktemp("empty"))
