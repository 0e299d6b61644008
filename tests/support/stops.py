"""Fault injection for interrupting a job just before it commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from lastro import filesystem
from lastro.schemas.spec import TableSpec


@contextmanager
def stopped_before_commit(spec: TableSpec) -> Iterator[None]:
    """Inject a failure between writing the table's data files and committing them, and assert that the job fails."""
    original_create_file = filesystem.create_file

    def fail_on_commit(spark: SparkSession, path: str) -> None:
        if f"/{spec.name}/commit=" in path and "/_batch-" not in path:
            raise InterruptedError("stopped by the test")
        original_create_file(spark, path)

    with patch.object(filesystem, "create_file", fail_on_commit), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield
