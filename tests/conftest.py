import os

import pytest

from draftlake.jobs.inputs import Inputs
from draftlake.session import build_session
from draftlake.sources.store import Store
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "draftlake-tests",
        local_cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Fail on implicit cross joins caused by a missing join condition.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = dict.fromkeys(awkward_tables.GROWING_TABLES, [])
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(scope="session")
def vocabulary(spark, awkward_dir):
    return Inputs(spark, awkward_dir).vocabulary


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
