import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from patronage.session import build_session, ensure_checkpoint_dir  # after path set-up


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="patronage-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, lambda: tempfile.mkdtemp(prefix="patronage-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
