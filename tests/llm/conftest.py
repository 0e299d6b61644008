"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest

from lastro.llm import joins
from tests.support.compare import configured


@pytest.fixture
def as_if_large(spark, many_partitions, monkeypatch) -> Iterator[None]:
    """Simulate large data: disable lookup broadcasts, lower the salting threshold and use small Arrow batches."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield
