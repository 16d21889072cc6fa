import os
import tempfile

import pytest

from sightline.session import local_session


def data_root(scale: str = "sf0.01") -> str:
    """A folder of raw tables; TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("sightline-tests", cores="4", partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
