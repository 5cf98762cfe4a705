"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` lake folders; there is no default.
"""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 lakes")
    return value


@pytest.fixture(scope="session")
def spark():
    from eodlake.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="eodlake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def lake_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def lake_odd() -> str:
    """The small lake with NULLs, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd lake beside the test data")
    return path


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
