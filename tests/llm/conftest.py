from __future__ import annotations

from collections.abc import Iterator

import pytest

from termtide.llm import joins
from termtide.session import overriding


@pytest.fixture
def beyond_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins to exercise the code path for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
