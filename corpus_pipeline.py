"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the last return rows
of their input with the same schema; see the operator each stage calls for how it handles nulls, ties and duplicates.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lastro.llm import quality_ranking
from lastro.llm.corpus import DOCUMENTS
from lastro.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from lastro.llm.mixing import filter_sampled
from lastro.llm.near_dedup.groups import drop_near_duplicates
from lastro.llm.near_dedup.shingles import SimilarityConfig
from lastro.llm.packing import pack_sequences, unpack_pieces
from lastro.llm.queries import DOCUMENT_TOKENIZER, mix_documents, load_training_labels
from lastro.llm.tokens import resolve_tokenizer_path
from lastro.runtime import new_scratch_path, materialize_as_parquet
from lastro.session import build_session
from lastro.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a ranking model trained on the labels in `sf_dir`. Always drops null and empty texts."""
    features_df = quality_ranking.extract_features(docs)
    return quality_ranking.train(
        features_df, load_training_labels(spark, sf_dir)
    ).keep_described(docs, features_df)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null and empty texts compare equal."""
    return drop_exact_duplicates(
        docs,
        DigestIndex(spark, new_scratch_path(spark, "digests")),
        batch=DOCUMENTS.name,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, width=5))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, temperature-weighted by source, language and topic. Null is a category."""
    return filter_sampled(mix_documents(docs))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences. Return each piece with its sequence, offset and tokens."""
    return unpack_pieces(
        pack_sequences(
            docs, resolve_tokenizer_path(DOCUMENT_TOKENIZER), capacity=2048, end_id=0
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("mixing", draw_mixture),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Filter, deduplicate, mix and pack a corpus.")
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
