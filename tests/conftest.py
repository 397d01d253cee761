"""Shared fixtures: one local Spark session and the folder of stored test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from siterank.config import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="siterank-test-")
    session = build_session("local[4]", app_name="siterank-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark_session_for_hypothesis(spark, odd):
    """The session, the odd tables and their listing rows as read, for property tests."""
    from tests.test_invariance import _listing_rows
    from siterank.sources.tables import read_table

    baseline = _listing_rows(read_table(spark, odd, "api_responses"), read_table(spark, odd, "search_pages"))
    return spark, odd, baseline
