"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from studylake.session import build_session
from studylake.sources.inputs import RAW_STUDIES
from tests import messy
from tests.support import DataFolder, make_raw_study_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since failed tasks are retried on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset with a few thousand study versions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return messy.write_input_tables(DataFolder(tmp_path_factory.mktemp("messy")))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="module", params=["sample_data", "messy_data", "empty_data"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, messy and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Return an empty data directory for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def raw_of(spark, data):
    """Return a factory that builds a raw table of documents, each stored under its payload key."""
    return lambda *documents: RAW_STUDIES.read(
        spark, data.add(raw_studies=make_raw_study_rows(*documents))
    )
