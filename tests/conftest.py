"""Shared fixtures: one local Spark session, the test-table folders and small CSV deliveries."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tallyline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tallyline-tests")
    yield session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture()
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="tallyline-test-"))
