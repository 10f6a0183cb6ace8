"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


def pytest_collectstart(collector):
    """Test modules travel to Python workers by value (they are not installed)."""
    module = getattr(collector, "module", None)
    if module is not None:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(module)


@pytest.fixture(scope="session")
def spark():
    from sensorflow.session import ensure_checkpoint_dir, get_session

    session = get_session("local[*]", app_name="sensorflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # tests set a shared folder only where the session has none
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="sensorflow-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd) test tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
