import pytest

from tallymill.session import session_settings
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_CONFIG, start_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
