"""Cluster runtime helpers: shared storage, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lastro import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# Opening a file takes about as long as parsing this many bytes of text.
OPEN_COST_BYTES = 2048

_ship_library_lock = threading.Lock()
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks per stage: the shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism to one task per core.

    By default Spark launches one task per folder, and the task overhead far exceeds the cost of the listing.
    """
    return _temporary_default_conf(
        spark, LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
    )


def pack_files_by_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so that input files are packed into partitions by size.

    By default a task reads at most 32 files, however small they are, and then writes its own tiny output file.
    """
    return _temporary_default_conf(spark, OPEN_COST_SETTING, OPEN_COST_BYTES)


def allow_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the minimum AQE partition size so that small datasets still use all cores.

    With the default minimum of 1 MB, a single task may have to write hundreds of partition folders.
    """
    return _temporary_default_conf(spark, MIN_PARTITION_SIZE_SETTING, OPEN_COST_BYTES)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    It may be unset only in local mode, where it falls back to a temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="lastro-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame as Parquet so that downstream reads benefit from column pruning."""
    folder = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python tasks can import it on executors where it is not installed."""
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        # If the package is not a directory, it was loaded from an archive that `spark-submit` already shipped.
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = filesystem.qualify_path(
            spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
        )
        filesystem.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
