from collections import Counter
from datetime import datetime

from lastro.runtime import pack_files_by_size
from lastro.sinks.files import land_files
from lastro.sources.files import decode_utf8, read_files
from lastro.sources.text_tables import (
    Delimited,
    FixedWidth,
    zip_file_rows,
    zip_file_rows_with_counts,
)
from tests.support.builders import table
from tests.support.compare import configured, get_physical_plan, collect_sorted

FILE_COLUMNS = "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz, content binary"


def test_landed_files_round_trip_without_duplicates(spark, tmp_path):
    arrived_at = datetime(2018, 11, 4, 0, 30, 0, 123456)
    files = [
        (-1, "", "plain.csv", arrived_at, b"a\r\n"),
        (2, "../up", "_hidden é+%20@.csv", arrived_at, bytes(range(256))),
        (3, "_lote=1", "empty.csv", arrived_at, b""),
        (4, "a b/c", "packed.gz", arrived_at, b"not really"),
    ]
    root = tmp_path / "land ing"
    for _ in range(2):
        land_files(table(spark, FILE_COLUMNS, files), str(root))
    assert collect_sorted(read_files(spark, str(root))) == files
    assert list(tmp_path.iterdir()) == [root]


def test_plain_files_are_matched_by_glob_recursively(spark, tmp_path):
    (tmp_path / "2024" / "q1").mkdir(parents=True)
    (tmp_path / "2024" / "q1" / "dados_1.csv").write_bytes(b"ok \xff")
    (tmp_path / "dados_2.csv").touch()
    (tmp_path / "dados_2.csv.tmp").write_text("skipped")
    files_df = read_files(spark, str(tmp_path), "dados_*.csv").select(
        "folder", "file_name", decode_utf8("content")
    )
    assert collect_sorted(files_df) == [
        ("", "dados_2.csv", ""),
        ("2024/q1", "dados_1.csv", "ok \N{REPLACEMENT CHARACTER}"),
    ]


def test_small_files_are_packed_into_partitions_by_size(spark, tmp_path):
    sizes = [200_000] * 16 + [10] * 600
    for index, size in enumerate(sizes):
        (tmp_path / f"{index}.csv").write_bytes(b"x" * size)
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "500000"}
    ), pack_files_by_size(spark):
        rows = collect_sorted(
            read_files(spark, str(tmp_path)).selectExpr(
                "spark_partition_id()", "length(content)"
            )
        )
    partition_bytes = Counter()
    for partition_id, size in rows:
        partition_bytes[partition_id] += size
    assert partition_bytes.total() == sum(sizes)
    assert max(partition_bytes.values()) <= 500_000
    assert len(partition_bytes) < len(sizes) / 2


def test_each_file_is_parsed_using_its_own_header(spark):
    contents = [
        "a,b\n1,2\n\n3",
        '\r\nb,x,a\r\n"4,5",,6\r\n',
        "\N{BYTE ORDER MARK}a\n7,8",
        "a,b",
        "",
    ]
    files_df = table(spark, "file int, content string", enumerate(contents))
    parsed_df = zip_file_rows(
        files_df, {"content": Delimited({"a": "a", "b": "b"}, ",")}
    )
    assert collect_sorted(parsed_df) == [
        (0, 1, "1", "2"),
        (0, 2, "3", None),
        (1, 1, "6", "4,5"),
        (2, 1, "7", None),
    ]


def test_fixed_width_row_numbers_skip_blank_lines(spark):
    files_df = table(spark, "content string", [("ab c\n  \nd",)])
    parsed_df = zip_file_rows(
        files_df, {"content": FixedWidth({"x": (1, 2), "y": (3, 9)})}
    )
    assert collect_sorted(parsed_df) == [(1, "ab", "c"), (2, "d", None)]


def test_shorter_and_missing_files_are_null_padded_without_shuffle(spark):
    file_pairs = [(1, "h\na\n,\nc", "z"), (2, None, "y"), (3, "h", None)]
    files_df = table(spark, "pair int, left string, right string", file_pairs)
    layouts = {"left": Delimited({"x": "h"}, ","), "right": FixedWidth({"y": (1, 1)})}
    zipped_df = zip_file_rows(files_df, layouts)
    assert collect_sorted(zipped_df) == [
        (1, 1, "a", "z"),
        (1, 2, None, None),
        (1, 3, "c", None),
        (2, 1, None, "y"),
    ]
    assert "Exchange" not in get_physical_plan(zipped_df)
    counts_df = (
        zip_file_rows_with_counts(files_df, layouts).select("pair", *layouts).distinct()
    )
    assert collect_sorted(counts_df) == [(1, 3, 1), (2, None, 1), (3, 0, None)]
