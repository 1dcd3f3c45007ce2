"""Shared fixtures: one local Spark session and the folders of stored tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


from folders import data_dir


@pytest.fixture(scope="session")
def spark():
    from ledgerloom.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="ledgerloom-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
