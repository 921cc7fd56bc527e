import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="shelfwise-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture()
def warehouse(spark):
    from shelfwise.session import new_run_dir
    from shelfwise.sinks.warehouse import Warehouse
    return Warehouse(spark, new_run_dir(spark, "test"), fresh=True)
