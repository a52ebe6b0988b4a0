"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return with_conflicting_columns(
        documents(spark, make_edge_case_rows()).repartition(3)
    )


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch) -> None:
    """Force shuffle joins by treating every intermediate table as too large to broadcast."""
    monkeypatch.setattr("tillbook.llm.stored.BROADCAST_BYTES", -1)
