"""Test queries on the sample tables against reference SQL, or by expected properties where SQL cannot express them."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from lastro.llm import queries
from lastro.sql_specs import load_sql
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(sample):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.host_quality_verdicts,
        queries.near_copy_groups,
        queries.exact_copy_groups,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, str(sample)), load_sql(query.__name__), sample)


def test_quality_predictions_are_accurate_on_held_out_documents(spark, sample, texts):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, str(sample)).collect()
    }
    assert scores.keys() == texts.keys()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    labels = [
        row
        for row in pq.read_table(sample / "labels.parquet").to_pylist()
        if scores[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["quality"], scores[row["doc_id"]].predicted) for row in labels
    )
    assert (confusion_matrix[0, 0] + confusion_matrix[1, 1]) / len(labels) >= 0.92
    assert confusion_matrix[0, 0] >= 2 * confusion_matrix[0, 1]


def test_packing_produces_near_minimal_sequence_count(spark, sample):
    packed_df = queries.packed_pieces(spark, str(sample))
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_sequences <= 1.01 * num_tokens / 2048 + 1


def test_license_is_reported_exactly_for_documents_that_declare_one(
    spark, sample, texts
):
    findings = queries.license_findings(spark, str(sample)).collect()
    assert {row.doc_id for row in findings} == texts.keys()
    licensed_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "license" in text.lower() or "reserved" in text.lower()
    }
    assert {row.doc_id for row in findings if row.license} == licensed_ids
