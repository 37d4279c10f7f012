import os
from pathlib import Path

import pytest

from skytally.session import create_local_session
from tests.odd_rows import make_edge_case_tables
from tests.support import SESSION_TIMEZONE_CONF, settings, write_archive


def get_archive_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the archives.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("OFF")
    with settings(session, SESSION_TIMEZONE_CONF):
        yield session


@pytest.fixture(scope="session")
def small_archive():
    return get_archive_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive():
    return get_archive_path("sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def archive(tmp_path_factory):
    """Return a factory that writes an archive from rows keyed by dataset name."""
    return lambda **tables: write_archive(tmp_path_factory.mktemp("archive"), **tables)
