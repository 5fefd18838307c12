from __future__ import annotations

from collections.abc import Iterator

import pytest

from cardwatch.llm import corpus
from cardwatch.session import session_settings
from tests.support.plans import SIMULATE_LARGE_INPUT_CONF, NO_BROADCAST_OR_COALESCE_CONF


@pytest.fixture
def at_scale(spark, monkeypatch) -> Iterator[None]:
    """Force the large-input code paths: hot key handling, many Arrow batches and no broadcasts."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(corpus, "_MIN_HOT_ROWS", 1)
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with session_settings(
        spark, SIMULATE_LARGE_INPUT_CONF | NO_BROADCAST_OR_COALESCE_CONF | arrow_conf
    ):
        yield


@pytest.fixture(params=["small", "at scale"])
def either_scale(request) -> None:
    if request.param == "at scale":
        request.getfixturevalue("at_scale")
