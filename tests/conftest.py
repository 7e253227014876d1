import os

import pytest

from servicelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "servicelens-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")
