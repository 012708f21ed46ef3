import os
import tempfile

import pytest

from larder.session import build_session, ensure_shared_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larder-test-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="larder-tests",
                            extra={"spark.driver.memory": "4g"})
    ensure_shared_dir(session, os.path.join(scratch, "shared"))
    yield session
    session.stop()
