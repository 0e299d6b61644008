"""Write raw files, byte for byte, to the landing folders read by `read_files`."""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastro import filesystem
from lastro.sources.files import stamp

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def land_files(files: DataFrame, root: str) -> None:
    """Write each row of `file_id`, `folder`, `file_name`, `arrived_at` and `content` as a file.

    Names are prefixed with a stamp built from the id and arrival time. Executors write each file to a temporary
    path and then rename it, and a retried task reuses the same names, so there are no partial or duplicate files.
    """
    stamped_df = files.withColumn("stamp", stamp("file_id", "arrived_at"))
    output_df = stamped_df.select(
        "folder", "stamp", "file_name", col("content").cast("binary")
    )
    write_batches = partial(
        _write_file_batches, root=filesystem.to_arrow_uri(files.sparkSession, root)
    )
    output_df.mapInArrow(write_batches, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def _write_file_batches(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = fs.FileSystem.from_uri(root)
    arrow_fs.create_dir(base_path)
    for batch in batches:
        for file in batch.to_pylist():
            folder = posixpath.join(base_path, _encode_folder_name(file["folder"]))
            arrow_fs.create_dir(folder)
            temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
            with arrow_fs.open_output_stream(temp_path, compression=None) as out:
                out.write(file["content"] or b"")
            arrow_fs.move(
                temp_path,
                posixpath.join(
                    folder, f"{file['stamp']}@{quote(file['file_name'], safe='')}"
                ),
            )
        yield pa.record_batch({"files": [batch.num_rows]})


def _encode_folder_name(folder: str) -> str:
    """Percent-encode a folder name as one path segment, so it cannot escape the root or be hidden from Spark."""
    encoded = quote(folder, safe="")
    return (
        f"%{ord(encoded[0]):X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )
