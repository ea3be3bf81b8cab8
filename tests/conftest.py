from __future__ import annotations

import os

import pytest

from tests.builders import make_dirty_tables, write_tables
from tests.support import lower_group_limits, start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), make_dirty_tables())


@pytest.fixture(params=["realistic", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    """Run a test on realistic tables, then on dirty tables with limits lowered to split every group."""
    if request.param == "realistic":
        return f"{data_root}/sf0.01"
    request.getfixturevalue("split_small_groups")
    return messy_dir


@pytest.fixture
def split_small_groups(monkeypatch):
    lower_group_limits(monkeypatch)


@pytest.fixture
def shuffling_session(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session
