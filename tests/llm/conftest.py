"""Shared fixtures for the corpus tests."""

import pytest

from shelfcast.llm import frames
from tests.support import settings


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
