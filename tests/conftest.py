import os

import pytest

from slalom.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="slalom-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest scale factor."""
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")
