import pytest

import corpus_pipeline
from lastro.llm.corpus import DOCUMENTS, LABELS
from lastro.runtime import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    reference_token_ids,
)
from tests.support.compare import collect_sorted


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, generate_prose(doc_id, 100 + doc_id)) for doc_id in range(100)
    ] + [(None, generate_prose(500, 150))]
    # Synthetic junk and duplicates: exact dedup keeps the largest ID, near dedup keeps the smallest.
    junk = [
        (doc_id, generate_prose(doc_id, 120).replace(" ", "### "))
        for doc_id in range(100, 120)
    ]
    duplicates = [clean[1], (-1, clean[2][1]), (200, clean[3][1] + " And more.")]
    rows = [
        (*row, ["web", "books", None][len(row[1] or "") % 3], "en")
        for row in [*clean, *junk, *duplicates, *enumerate(EDGE_CASE_TEXTS[:3], 300)]
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id in range(120)]
    spark.createDataFrame(labels, LABELS.ddl).coalesce(1).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [
        documents(
            spark,
            rows,
            "source",
            "lang",
            clashing=["kept", "digest", "doc", "component", "features"],
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_as_parquet(stage(spark, results[-1], str(tmp_path)), name)
        )
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered_ids, exact_dedup_ids, near_dedup_ids, sampled_ids = (
        [doc_id for (doc_id,) in collect_sorted(result, "doc_id")]
        for result in results[:-1]
    )
    assert filtered_ids == [None, -1, 0, 1, *range(1, 100), 200]
    assert exact_dedup_ids == [None, *range(100), 200]
    assert near_dedup_ids == [None, *range(100)]
    assert set(sampled_ids) < set(near_dedup_ids) and len(sampled_ids) == pytest.approx(
        50, abs=15
    )
    packed = {
        row.doc_id: list(memoryview(row.tokens).cast("I"))
        for row in results[-1].collect()
    }
    assert packed == dict(
        zip(
            sampled_ids,
            reference_token_ids(map(dict(clean).get, sampled_ids), 0),
            strict=True,
        )
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    for spec in (DOCUMENTS, LABELS):
        spark.createDataFrame([], spec.ddl).coalesce(1).write.parquet(
            str(tmp_path / f"{spec.name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
