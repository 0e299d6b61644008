"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lastro.operators import combine
from lastro.session import build_session
from lastro.warehouse import Warehouse
from tests.support.builders import write_tables
from tests.support.compare import MULTI_PARTITION_CONF, configured
from tests.support.hostile import generate_fuzz_tables

# The tests run many short jobs, for which the optimizing (C2) JIT compiler costs more than it saves.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms3g -Xmn1g -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    """Return three directories, each with all input tables: realistic samples, fuzzed edge cases and empty tables."""
    return {
        "sample": data_root / "sf0.01",
        "hostile": write_tables(
            tmp_path_factory.mktemp("hostile"),
            generate_fuzz_tables(seed=1, families=20),
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Simulate large data: disable partition coalescing and automatic broadcasts, and lower the salting threshold."""
    monkeypatch.setattr(combine, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(combine, "BROADCAST_ROWS", 0)
    with configured(spark, MULTI_PARTITION_CONF):
        yield
