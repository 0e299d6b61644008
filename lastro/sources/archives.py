"""Extract ZIP and gzipped tar archives on the executors, in parallel across archives.

Each archive is first validated by reading it to the end, so a corrupt archive yields no partial data. Its members are
then streamed in chunks of a few thousand lines, so only the compressed bytes must fit in a task's memory.
"""

from __future__ import annotations

import gzip
import io
import lzma
import posixpath
import struct
import sys
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import count, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each member path in an archive to a function that opens it.
Members = Mapping[str, Callable[[], BinaryIO]]

GZIP_MAGIC = b"\x1f\x8b"
LINES_PER_CHUNK = 5000
READ_BYTES = 1 << 16
# Flush a record batch to Spark once the buffered text reaches this many characters.
MAX_BATCH_CHARS = 8_000_000

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)


def unpack_archives(
    archives: DataFrame, lines_per_row: int = LINES_PER_CHUNK
) -> DataFrame:
    """Extract each archive's binary `content` into rows of `member`, `content` (a chunk of lines) and `lines_before`.

    Other columns are preserved. The archive format is detected from its magic bytes. An archive that cannot be read
    to the end yields a single row with the error in `reason`.
    """
    return _unpack(
        archives,
        partial(_iter_member_chunks, size=lines_per_row),
        ["member", "content"],
    )


def unpack_aligned_chunks(
    archives: DataFrame,
    files: Mapping[str, tuple[str, int]],
    lines_per_row: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Like `unpack_archives`, but for selected line-aligned files. Each row holds the same line range of every file.

    `files` maps an output column to a file's base name and header line count. Headers are repeated in every chunk and
    blank lines are dropped. If several members share a name, the first path in sort order is used; a missing file is
    treated as empty.
    """
    return _unpack(
        archives,
        partial(_iter_aligned_chunks, files=dict(files), size=lines_per_row),
        list(files),
    )


def list_members(archive: bytes) -> Members:
    """Return an archive's regular files, keeping the last of any duplicate paths. Read it fully; raise if corrupt."""
    if not archive:
        raise ValueError("the file is empty")
    if archive.startswith(GZIP_MAGIC):
        reader = _open_tar(archive)
        members = {
            entry.name: partial(_open_tar_member, archive, entry)
            for entry in reader
            if entry.isfile()
        }
        # A corrupt header ends iteration silently, so check that only zero padding follows the last member.
        reader.fileobj.seek(reader.offset)
        if any(block.strip(b"\0") for block in _iter_blocks(reader.fileobj)):
            raise tarfile.ReadError("damaged member header")
        return members
    reader = zipfile.ZipFile(io.BytesIO(archive))
    entries = [entry for entry in reader.infolist() if not entry.is_dir()]
    for entry in entries:
        if sum(map(len, _iter_blocks(reader.open(entry)))) != entry.file_size:
            raise zipfile.BadZipFile(f"{entry.filename} is cut short")
    return {
        entry.filename: partial(_open_zip_member, reader, entry) for entry in entries
    }


def _open_tar(archive: bytes) -> tarfile.TarFile:
    return tarfile.TarFile(
        fileobj=gzip.GzipFile(fileobj=io.BytesIO(archive)),
        encoding="utf-8",
        errors="replace",
    )


def _open_tar_member(archive: bytes, entry: tarfile.TarInfo) -> BinaryIO:
    """Open a member on its own stream, because seeking backwards in gzip restarts decompression."""
    return _open_tar(archive).extractfile(entry)


def _open_zip_member(packed: zipfile.ZipFile, entry: zipfile.ZipInfo) -> BinaryIO:
    return io.BufferedReader(packed.open(entry))


def _iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, READ_BYTES), b"")


def _decode_lines(lines: Iterable[bytes]) -> str:
    return b"".join(lines).decode(errors="replace")


def _iter_member_chunks(members: Members, size: int) -> Iterator[dict]:
    for path, open_member in members.items():
        lines, offset = open_member(), 0
        while chunk := list(islice(lines, size)):
            yield {
                "member": path,
                "content": _decode_lines(chunk),
                "lines_before": offset,
            }
            offset += size


def _iter_aligned_chunks(
    members: Members, files: Mapping[str, tuple[str, int]], size: int
) -> Iterator[dict]:
    lines, headers = {}, {}
    for column, (name, header_lines) in files.items():
        paths = [path for path in members if posixpath.basename(path) == name]
        stream = members[min(paths)]() if paths else ()
        lines[column] = (
            line for line in stream if line.lstrip(b" ") not in (b"", b"\n", b"\r\n")
        )
        headers[column] = list(islice(lines[column], header_lines))
    for offset in count(0, size):
        chunks = {
            column: list(islice(line_iter, size)) for column, line_iter in lines.items()
        }
        if not any(chunks.values()):
            return
        yield {
            "lines_before": offset,
            **{
                column: _decode_lines(headers[column] + chunk)
                for column, chunk in chunks.items()
            },
        }


def _unpack(
    archives: DataFrame,
    chunker: Callable[[Members], Iterator[dict]],
    text_columns: list[str],
) -> DataFrame:
    new_fields = pa.schema(
        {
            **dict.fromkeys(text_columns, pa.string()),
            "lines_before": pa.int32(),
            "reason": pa.string(),
        }
    )
    schema = pa.schema([*to_arrow_schema(archives.drop("content").schema), *new_fields])

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for archive in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        ):
            try:
                chunks = chunker(list_members(archive.pop("content")))
            except CORRUPT_ARCHIVE_ERRORS as error:
                chunks = [{"reason": f"{type(error).__name__}: {error}"}]
            for chunk in chunks:
                rows.append(archive | chunk)
                buffered_chars += sum(
                    len(chunk.get(column, "")) for column in text_columns
                )
                if buffered_chars >= MAX_BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(
        unpack_batches, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )
