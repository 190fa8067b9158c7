import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_data
from threadtrail.operators import audiences, cooccurrence, forest, skew
from threadtrail.session import create_local_session, overridden


def pytest_collection_modifyitems(items):
    for item in items:
        if "as_if_large" in item.fixturenames:
            item.add_marker("large_plans")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=3)
    session.sparkContext.setLogLevel("ERROR")
    # Use a large UTC offset to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: broadcast joins disabled, hot keys and many blocks."""
    monkeypatch.setattr(skew, "TASK_ROWS", 4)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 60)
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 3)
    monkeypatch.setattr(audiences, "WIDE_REACH", 4)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
