import os
from pathlib import Path

import pytest

from shelfrank.session import build_session
from shelfrank.sources.tables import Tables
from tests import worked_example
from tests.support import NO_AUTO_BROADCAST_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        }
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def large_plans(spark):
    """Disable auto-broadcast so that every operator uses its plan for large inputs."""
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF if request.param == "large" else {}):
        yield
