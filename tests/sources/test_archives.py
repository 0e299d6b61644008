import tracemalloc

import pytest

from lastro.sources.archives import list_members, unpack_archives, unpack_aligned_chunks
from tests.support.builders import table, tar_archive, zip_archive
from tests.support.compare import collect_sorted

pytestmark = pytest.mark.parametrize("pack", [zip_archive, tar_archive])


def packed(spark, *archives: bytes):
    return table(spark, "archive_id bigint, content binary", enumerate(archives))


def test_duplicates_resolve_to_last_member_per_path_and_min_path_per_name(spark, pack):
    archive_df = packed(
        spark,
        pack(
            [
                ("b/x.txt", b"shadowed"),
                ("a/x.txt", b"first"),
                ("a/x.txt", b"last \xff"),
                ("é", b"\n"),
            ]
        ),
    )
    last_content = "last \N{REPLACEMENT CHARACTER}"
    assert dict(collect_sorted(unpack_archives(archive_df), "member", "content")) == {
        "a/x.txt": last_content,
        "b/x.txt": "shadowed",
        "é": "\n",
    }
    assert collect_sorted(
        unpack_aligned_chunks(archive_df, {"x": ("x.txt", 0)}), "x"
    ) == [(last_content,)]


def test_corrupt_archive_returns_error_reason_and_no_members(spark, pack):
    valid_archive = pack(
        [("intact.txt", b"fine"), ("large.txt", bytes(range(256)) * 50)]
    )
    # Simulate corruption: truncation at many offsets, overwritten bytes, and non-archive content.
    corrupt_archives = [
        *(valid_archive[:end] for end in range(0, len(valid_archive), 37)),
        valid_archive[:-1],
        b"<html>error</html>",
    ]
    corrupt_archives.append(valid_archive[:200] + b"\0" * 8 + valid_archive[208:])
    unpacked_df = unpack_archives(
        packed(spark, *corrupt_archives), lines_per_row=1
    ).selectExpr("archive_id", "member", "reason IS NOT NULL")
    assert collect_sorted(unpacked_df) == [
        (archive_id, None, True) for archive_id in range(len(corrupt_archives))
    ]


def test_members_are_split_into_aligned_line_chunks(spark, pack):
    archive_df = packed(
        spark,
        pack(
            [("left", b"\nh\n1\n \r\n2\r\n3"), ("unwanted", b"u"), ("right", b"a\nb\n")]
        ),
    )
    assert collect_sorted(
        unpack_archives(archive_df, 4).filter("member = 'left'"),
        "lines_before",
        "content",
    ) == [
        (0, "\nh\n1\n \r\n"),
        (4, "2\r\n3"),
    ]
    files = {"x": ("left", 1), "y": ("right", 0), "z": ("absent", 1)}
    assert collect_sorted(
        unpack_aligned_chunks(archive_df, files, 2), "lines_before", *files
    ) == [
        (0, "h\n1\n2\r\n", "a\nb\n", ""),
        (2, "h\n3", "", ""),
    ]


def test_large_member_is_streamed_with_bounded_memory(pack):
    archive = pack([("large.txt", (b"x" * 199 + b"\n") * 200_000)])
    tracemalloc.start()
    line_count = sum(1 for _ in list_members(archive)["large.txt"]())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (line_count, peak_bytes < 2_000_000) == (200_000, True)
