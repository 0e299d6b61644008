"""List directories in parallel on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, timestamp_millis
from pyspark.sql.pandas.types import from_arrow_schema

from lastro import filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An entry is either an empty file or, if `modified_ms` is null, a directory still to be listed.
ENTRY_SCHEMA = pa.schema({"path": pa.string(), "modified_ms": pa.int64()})


def list_empty_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Return the relative `path` and `modificationTime` of each empty file under `root`, or only in `folders` if given.

    One task lists the top level, then its subdirectories are distributed across tasks. Hidden files that Spark's
    readers ignore are skipped.
    """
    uri = filesystem.to_arrow_uri(spark, root)
    schema = from_arrow_schema(ENTRY_SCHEMA)
    start_paths = explode(lit([f"{folder}/" for folder in folders] or [""])).alias(
        "path"
    )
    seed_df = spark.range(1, numPartitions=1).select(
        start_paths, lit(None).cast("bigint").alias("modified_ms")
    )
    top_level_df = seed_df.mapInArrow(
        partial(_list_entries, root=uri, descend=False), schema
    )
    empty_files_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(partial(_list_entries, root=uri, descend=True), schema)
    return empty_files_df.select(
        "path", timestamp_millis("modified_ms").alias("modificationTime")
    )


def _list_entries(
    batches: Iterator[pa.RecordBatch], root: str, descend: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and expand each directory into its empty files and subdirectories."""
    arrow_fs, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        yield batch.filter(batch["modified_ms"].is_valid()).cast(ENTRY_SCHEMA)
        pending_folders = (
            batch["path"].filter(batch["modified_ms"].is_null()).to_pylist()
        )
        while pending_folders:
            folder, entries = pending_folders.pop(), []
            for entry in arrow_fs.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            ):
                name = entry.base_name
                if (
                    name.startswith(".")
                    or (name.startswith("_") and "=" not in name)
                    or name.endswith("._COPYING_")
                ):
                    continue
                if entry.type == fs.FileType.Directory and descend:
                    pending_folders.append(f"{folder}{name}/")
                elif entry.type == fs.FileType.Directory:
                    entries.append({"path": f"{folder}{name}/"})
                elif entry.size == 0:
                    entries.append(
                        {
                            "path": folder + name,
                            "modified_ms": entry.mtime_ns // 1_000_000,
                        }
                    )
            if entries:
                yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
