import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from modulake.session import build_session

    scratch = tempfile.mkdtemp(prefix="modulake-tests-")
    s = build_session("local[4]", spark_sql_shuffle_partitions="8", spark_checkpoint_dir=scratch + "/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def folder():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="modulake-case-")
