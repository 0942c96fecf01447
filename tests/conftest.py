"""Shared fixtures: the Spark session and the four datasets used in end-to-end query tests."""

import os
from contextlib import nullcontext

import pytest

from daybook.session import build_session
from daybook.sources.lake import Lake
from tests.support import awkward
from tests.support.frames import without_coalescing, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose unintended conversions through the session time zone.
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory):
    """Write the edge-case tables as unevenly sized files, including an empty one."""
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        cuts=(0.02, 0.3, 0.3, 0.45),
        **awkward.tables(),
    )


@pytest.fixture(params=["sample", "awkward", "scattered", "empty"])
def data_dir(request, spark):
    with without_coalescing(spark) if request.param == "scattered" else nullcontext():
        yield request.getfixturevalue(f"{request.param}_dir")
