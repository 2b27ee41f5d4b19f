"""Shared fixtures for the text operator tests."""

import pytest

from fieldmetrics import session
from tests.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with broadcast joins enabled, and with them disabled to force shuffle joins."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
