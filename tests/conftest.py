import os
from pathlib import Path

import pytest

from dayloom import build_session
from dayloom.sources.files import Folder
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--all-data",
        action="store_true",
        help="also compare every job with its SQL on the sample tables and on empty ones",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone. Apia is far from UTC and skipped 2011-12-30.
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def crash_at_commit(monkeypatch):
    """`crash_at_commit(n)` makes the nth commit from now fail after its files are written."""
    original_create_text = Folder.create_text
    crash_schedule = []

    def create_or_crash(folder, name, text):
        if crash_schedule and crash_schedule.pop():
            raise OSError("simulated crash")
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_or_crash)
    return lambda n: crash_schedule.extend([True] + [False] * (n - 1))
