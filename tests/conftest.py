import os
from pathlib import Path

import pytest

from sitetally.functions import clock
from sitetally.session import build_session
from tests.builders import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="module")
def extra_settings():
    """Override this fixture in a test module to customize the Spark session config."""
    return {}


@pytest.fixture(scope="module")
def spark(tmp_path_factory, extra_settings):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Neither UTC nor the site's time zone, so tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings | extra_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def on_the_live_day(monkeypatch):
    """Patch ``clock.today`` to return the date of the sample's intraday shard."""
    monkeypatch.setattr(clock, "today", lambda: "20250203")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
