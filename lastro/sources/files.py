"""Read directories of whole files into a DataFrame.

Reports, archives and API responses are not splittable: line numbering and footer detection need the whole
file. Each file therefore becomes one row. Files are read in parallel, and each must fit in a task's memory.
Jobs that may read many small files run inside `pack_files_by_size`.

A file is stored under either its original name or a stamped name, `<id>@<arrival time>@<name>`, which lets a
directory hold several downloads with the same name. In a stamped path, the folder and name are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    translate,
    try_url_decode,
    when,
    xxhash64,
)

from lastro import filesystem
from lastro.functions.columns import eval_once
from lastro.runtime import batched_listing, materialize, run_concurrently
from lastro.sources.listing import list_empty_files

# File systems reject colons, so stamped names encode `2024-06-01 08:30:00` as `2024-06-01T08_30_00`.
TIME_MARKS, STAMP_MARKS = " :", "T_"
STAMPED_NAME_PATTERN = r"\A(-?[0-9]{1,19})@([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9_.]+)@(.*)\z"
URI_PREFIX_PATTERN = r"\A[^/:]+:(//[^/]*)?"
GLOB_TO_REGEX = {"*": ".*", "?": ".", "{": "(?:", ",": "|", "}": ")"}


def read_files(
    spark: SparkSession, root: str, name_glob: str = "*", folders: Sequence[str] = ()
) -> DataFrame:
    """Return one row per file under `root`: `file_id`, `folder`, `file_name`, `arrived_at` and binary `content`.

    `folder` is relative to `root`. For unstamped files, `arrived_at` is the modification time and `file_id` is a
    hash of the path and that time. Only files matching `name_glob`, which supports `*`, `?` and `{a,b}`, are opened.
    If `folders` is given, the scan is limited to those subdirectories.
    """
    candidate_paths = (f"{root}/{folder}" for folder in folders)
    paths = (
        [path for path in candidate_paths if filesystem.exists(spark, path)]
        if folders
        else root
    )
    reader = spark.read.format("binaryFile")
    glob = f"{{{name_glob},*@*@{name_glob}}}"

    def scan_files() -> DataFrame:
        with batched_listing(spark):
            return reader.load(paths, recursiveFileLookup=True, pathGlobFilter=glob)

    # Spark skips zero-byte files, but empty downloads must still be detected and reported.
    empty_df = list_empty_files(spark, root, folders).filter(
        substring_index("path", "/", -1).rlike(_glob_to_regex(glob))
    )
    scanned_df, empty_df = run_concurrently(
        spark, scan_files, lambda: materialize(empty_df)
    )

    root_path = re.sub(
        URI_PREFIX_PATTERN, "", filesystem.qualify_path(spark, root)
    ).rstrip("/")
    full_path = _percent_decode(
        regexp_replace("_metadata.file_path", URI_PREFIX_PATTERN, "")
    )
    relative_path = eval_once(substr(full_path, lit(len(root_path) + 2))).alias("path")
    files_df = scanned_df.select(
        relative_path, "modificationTime", "content"
    ).unionByName(empty_df.withColumn("content", lit(b"")))
    return files_df.select(
        inline(array(_parse_file_metadata("path", "modificationTime"))), "content"
    )


def stamp(file_id_col: str, arrived_at_col: str) -> Column:
    """Build the `<id>@<arrival time>` prefix of a stamped file name from the given columns."""
    timestamp = translate(col(arrived_at_col).cast("string"), TIME_MARKS, STAMP_MARKS)
    return concat_ws("@", col(file_id_col).cast("string"), timestamp)


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def _parse_file_metadata(path_col: str, modified_at_col: str) -> Column:
    name = substring_index(path_col, "/", -1)
    folder = regexp_extract(path_col, r"(?s)\A(.*)/", 1)
    file_id, timestamp, original_name = (
        regexp_extract(name, STAMPED_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    stamped_metadata = struct(
        file_id.try_cast("bigint").alias("file_id"),
        _percent_decode(folder).alias("folder"),
        _percent_decode(original_name).alias("file_name"),
        translate(timestamp, STAMP_MARKS, TIME_MARKS)
        .try_cast("timestamp_ntz")
        .alias("arrived_at"),
    )
    default_metadata = struct(
        xxhash64(path_col, modified_at_col).alias("file_id"),
        folder.alias("folder"),
        name.alias("file_name"),
        col(modified_at_col).cast("timestamp_ntz").alias("arrived_at"),
    )
    return when(name.rlike(STAMPED_NAME_PATTERN), stamped_metadata).otherwise(
        default_metadata
    )


def _glob_to_regex(glob: str) -> str:
    return (
        rf"(?s)\A{''.join(GLOB_TO_REGEX.get(char, re.escape(char)) for char in glob)}\z"
    )


def _percent_decode(text: Column | str) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
