import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from cifharvest.session import build_session
    session = build_session(app_name="cifharvest-tests", master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="cifharvest-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
