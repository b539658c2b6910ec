import os
import tempfile

import pytest

from beatline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="beatline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="beatline-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")
