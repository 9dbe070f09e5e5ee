import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import session_settings
from tickerloom.operators.groups import MAX_GROUP_ROWS_SETTING
from tickerloom.runtime.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def delivered_dir() -> str:
    """Directory of realistic input tables: 20 tickers over five years."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables that consist mostly of edge cases."""
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def oversized_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the group size limit so that any group of more than two rows is too large for a single task."""
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: "2"}):
        yield
