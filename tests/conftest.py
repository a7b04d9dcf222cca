import os
import tempfile

import pytest

from linkpulse.session import build_session


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="linkpulse-tests-")
    session = build_session(
        app="linkpulse-tests", master="local[*]", shuffle_partitions=8, checkpoint_dir=checkpoints
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for one test's tables, checkpoints and topics."""
    return str(tmp_path)
