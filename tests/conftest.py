import os

import pytest

from gridtide.session import build_session
from gridtide.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a session with a large UTC offset to expose any dependence on its time zone."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
