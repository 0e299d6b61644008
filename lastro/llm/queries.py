"""Queries that apply the corpus operators to full tables in a data directory, as functions of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    inline_outer,
    lower,
    sha2,
    size,
    transform,
)

from lastro.llm import quality_ranking
from lastro.llm.chat import format_conversations, summarise_conversations
from lastro.llm.corpus import DOCUMENTS, LABELS
from lastro.llm.exact_dedup import DigestIndex
from lastro.llm.host_rules import METRICS, apply_host_rules
from lastro.llm.licenses import scan_licenses
from lastro.llm.mixing import count_words, mix, topic_by_cues
from lastro.llm.near_dedup.groups import group_near_duplicates
from lastro.llm.near_dedup.shingles import SimilarityConfig
from lastro.llm.packing import pack_sequences, unpack_pieces
from lastro.llm.pii import scan as pii
from lastro.llm.pii.patterns import BASE_DETECTORS
from lastro.llm.token_files import read_tokens, write_tokens
from lastro.llm.tokens import resolve_tokenizer_path
from lastro.runtime import new_scratch_path
from lastro.sources.tables import read_table

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
# Chat formatting needs a tokenizer that preserves case and whitespace.
CHAT_TOKENIZER = "byte_bpe_50k.json"


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are used only for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_table(spark, data_dir, LABELS).filter(~held_out())


def mix_documents(docs: DataFrame) -> DataFrame:
    """Use `mix` to sample half of all words, with temperature-scaled proportions by source, language and topic."""
    return mix(
        docs,
        {"source": "source", "lang": "lang", "topic": topic_by_cues()},
        count_words(),
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it is kept, given its source's failure rate."""
    verdicts_df = apply_host_rules(
        read_table(spark, data_dir, DOCUMENTS), host="source"
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts_df.select(
        "doc_id",
        *METRICS,
        "base_failed",
        "kept",
        failed_rules,
        "host",
        "failure_rate",
        "host_verdict",
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingles, and whether the document is kept."""
    return group_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), SimilarityConfig(threshold)
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then summarise them by decoding their token IDs and loss masks."""
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER)
    return summarise_conversations(
        format_conversations(turns, tokenizer_path), tokenizer_path
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 2048
) -> DataFrame:
    """Return the position of each document, or each chunk of a long document, in the packed sequences."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return unpack_pieces(
        pack_sequences(
            docs, resolve_tokenizer_path(DOCUMENT_TOKENIZER), capacity, end_id=0
        )
    ).drop("tokens")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match with its coverage and span. A document with no match gets one row of nulls."""
    return scan_licenses(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", inline_outer("licenses")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and whether it is sampled into the mixture."""
    mixture_df = mix_documents(read_table(spark, data_dir, DOCUMENTS))
    return mixture_df.select("doc.doc_id", "cell.*", "n_tokens", "probability", "kept")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, computed with a fresh digest index."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    verdicts_df = index.add(
        read_table(spark, data_dir, DOCUMENTS), batch=DOCUMENTS.name
    )
    return verdicts_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranking model trained without the holdout labels."""
    features_df = quality_ranking.extract_features(
        read_table(spark, data_dir, DOCUMENTS)
    )
    model = quality_ranking.train(features_df, load_training_labels(spark, data_dir))
    scored_df = features_df.select(
        "doc_id",
        held_out().alias("held_out"),
        model.score(col("features")).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, DOCUMENTS),
        output_dir,
        resolve_tokenizer_path(DOCUMENT_TOKENIZER),
        end_id=1,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-type counts and a digest of the spans found by the base detectors."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    detections_df = pii.detect_pii(
        docs, pii.train(pii.generate_synthetic_annotations(docs))
    )
    base_spans = F.filter("spans", lambda span: span["base"])
    counts = (
        (size(base_spans) - size(array_remove(base_spans["kind"], kind))).cast("bigint")
        for kind in BASE_DETECTORS
    )
    return detections_df.select(
        "doc_id",
        *(
            count.alias(f"n_{kind}")
            for kind, count in zip(BASE_DETECTORS, counts, strict=True)
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
