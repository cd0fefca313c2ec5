import os

import pytest

from tidecast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("tidecast-tests", master="local[4]", shuffle_partitions=4, driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
