"""Shared fixtures: one local session, a run-unique shared folder, and the table folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from flowwarden.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="flowwarden-test-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")
