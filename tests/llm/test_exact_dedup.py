import hashlib

import pyarrow.parquet as pq

from lastro.llm.exact_dedup import DigestIndex, drop_exact_duplicates, text_digest
from tests.llm.support import documents, generate_prose
from tests.support.compare import in_order, get_physical_plan, collect_sorted

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_later_batches_are_deduplicated_against_persisted_index(
    spark, tmp_path, as_if_large
):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    first_batch = documents(spark, [(1, "a"), (2, "a"), (3, "b"), (4, "A"), (5, "a ")])
    first_result = collect_sorted(index.add(first_batch, "monday"), *RESULT_COLUMNS)
    assert first_result == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]

    # Simulate a new session, which has the index directory but no catalog entry.
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, str(tmp_path / "index"), buckets=9)
    assert reopened.buckets == 4
    second_batch = documents(
        spark, [(3, "b"), (8, "c"), *((doc_id, "a") for doc_id in range(10, 40))]
    )
    expected = [
        (3, 3, 1, False),
        (8, 8, 1, True),
        *((doc_id, 2, 30, False) for doc_id in range(10, 40)),
    ]
    assert (
        collect_sorted(reopened.add(second_batch, "tuesday"), *RESULT_COLUMNS)
        == expected
    )

    compacted = reopened.compact_to(str(tmp_path / "compacted"), buckets=2)
    assert len(list((tmp_path / "compacted").rglob("*.parquet"))) <= 2
    assert (
        collect_sorted(compacted.add(first_batch, "monday"), *RESULT_COLUMNS)
        == first_result
    )
    assert collect_sorted(compacted.entries(), "keep_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (8,),
    ]


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=8)
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    index.add(docs, "first")
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 8
    assert all(digests == sorted(digests) for digests in digests_per_file)
    assert set().union(*digests_per_file) == {
        hashlib.sha256(str(doc_id).encode()).digest() for doc_id in range(200)
    }
    plan = get_physical_plan(index.unseen(docs.select(text_digest().alias("digest"))))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark, tmp_path):
    long_text = generate_prose(1, 200_000)
    kept_rows = [
        (2, ""),
        (3, "twice"),
        (4, "own"),
        (5, "shared"),
        (None, "alone"),
        (7, long_text),
        (8, long_text + "."),
    ]
    duplicate_rows = [
        (1, None),
        (3, "twice"),
        (4, "shared"),
        (None, "shared"),
        (None, "alone"),
        (6, long_text),
    ]
    docs = documents(
        spark,
        duplicate_rows + kept_rows,
        clashing=["digest", "row", "kept", "whole", "batch"],
    )
    result = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)), "all")
    assert result.columns == docs.columns
    assert collect_sorted(result, "doc_id", "text") == in_order(kept_rows)


def test_empty_batch_is_noop(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert (
        index.add(documents(spark, []), "none").collect()
        == index.entries().collect()
        == []
    )
