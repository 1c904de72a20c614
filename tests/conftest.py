from __future__ import annotations

import os

import pytest

from tests.messy import MessyDataGenerator
from tests.support import write_folder
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[tuple]]:
    return MessyDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory, messy_rows) -> str:
    return write_folder(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_folder", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)
