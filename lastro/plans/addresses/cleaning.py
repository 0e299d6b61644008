"""Address standardisation, and the profiling queries used to tune the cleaning rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    spark_partition_id,
    zeroifnull,
)

from lastro.functions.addresses import normalize_postal_code, strip_leading_symbols
from lastro.functions.amounts import safe_divide
from lastro.functions.columns import eval_once
from lastro.operators.cleaning import split_addresses, standardize_addresses
from lastro.operators.combine import union_all
from lastro.operators.numbering import rank_descending
from lastro.runtime import new_scratch_path, get_task_count
from lastro.schemas.feeds import ADDRESS_FEEDS
from lastro.schemas.spec import TableSpec
from lastro.schemas.star import ADDRESS_HISTORY
from lastro.sinks.catalog import create_table, insert_select
from lastro.sources.tables import read_address_columns, read_head_offices

DISTINCT_ADDRESSES = TableSpec(
    "distinct_addresses", ADDRESS_HISTORY.table.types_without("id")
)

FIRST_SEEN_QUERY = """
SELECT cnpj, 'SEDE' AS address_type, CAST(min(data) AS DATE) AS registration_date, CAST(NULL AS DATE) AS date_end,
       street, complement, number, neighborhood, city, state, postalcode, CAST(NULL AS STRING) AS branch_code
FROM {view}
GROUP BY cnpj, street, complement, number, neighborhood, city, state, postalcode
"""

# Minimum relative frequency for a word to be reported. A sketch tracking this many words has an error below
# 0.0003 of the total word count, so every word at or above 0.5% is reported and none below 0.4% is.
FREQUENT_WORD_SHARE = 0.0045
MAX_TRACKED_WORDS = 10_000


def insert_addresses(cleaned_df: DataFrame, table: str, location: str) -> None:
    """Register the cleaned rows as the temp view `<table>_source` and insert the distinct addresses using SQL."""
    spark = cleaned_df.sparkSession
    view = f"{table.replace('.', '_')}_source"
    cleaned_df.createOrReplaceTempView(view)
    create_table(spark, table, DISTINCT_ADDRESSES, location)
    insert_select(spark, table, DISTINCT_ADDRESSES, FIRST_SEEN_QUERY.format(view=view))


def house_number_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw address with its street type expanded, split at the house number.

    Shows how the rules parse each spelling before text normalisation. `head` and `tail` are not trimmed.
    """
    addresses = read_address_columns(spark, data_dir, ["endereco"]).select("endereco")
    parsed = split_addresses(addresses.filter("endereco IS NOT NULL").distinct())
    return parsed.select("endereco", "expanded", "head", "number_text", "tail")


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every head-office row with its address standardised into the warehouse's seven address columns.

    Spelling is normalised so that the history records a new version only when the address really changed.
    """
    cleaned_df = standardize_addresses(read_head_offices(spark, data_dir))
    return cleaned_df.select("source", "cnpj", "data", *ADDRESS_HISTORY.attributes)


def sql_insert_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each institution's distinct addresses and their first-seen dates into a new catalog table and return it.

    This is the entry point for SQL users. It does not track history: no rows are end-dated, and a recurring address
    appears only once.
    """
    table = f"{DISTINCT_ADDRESSES.name}_{uuid.uuid4().hex}"
    insert_addresses(
        clean_addresses(spark, data_dir),
        table,
        new_scratch_path(spark, DISTINCT_ADDRESSES.name),
    )
    return spark.table(table)


def house_number_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of addresses with a parsed house number, per feed and overall (`all`).

    A regression caused by a change to the rules or to a feed's format shows up here first.
    """
    parsed = split_addresses(read_address_columns(spark, data_dir, ["endereco"]))
    counts = parsed.groupBy("source").agg(
        count("*").alias("rows"), count("number_text").alias("numbered")
    )
    all_feeds = spark.range(1).select(
        explode(lit([feed.name for feed in ADDRESS_FEEDS])).alias("source")
    )
    totals = (
        union_all([counts, all_feeds])
        .rollup("source")
        .agg(
            zeroifnull(F.sum("rows")).alias("total_rows"),
            zeroifnull(F.sum("numbered")).alias("with_number"),
        )
        .withColumn("without_number", col("total_rows") - col("with_number"))
    )
    return totals.fillna("all", "source").withColumns(
        {
            "with_pct": safe_divide(col("with_number") * 100, "total_rows"),
            "without_pct": safe_divide(col("without_number") * 100, "total_rows"),
        }
    )


def address_tail_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `tail` (the text after the house number) with its frequency and frequency rank.

    The most frequent tails are the best candidates for new cleaning rules. Equal counts share a rank.
    """
    parsed = split_addresses(read_address_columns(spark, data_dir, ["endereco"]))
    tails = parsed.select(eval_once(strip_leading_symbols("tail")).alias("tail"))
    counts = tails.filter("tail != ''").groupBy("tail").agg(count("*").alias("freq"))
    return rank_descending(counts, "freq", "freq_rank")


def malformed_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postal codes that contain non-alphanumeric characters after hyphen removal, per feed and institution.

    These codes reach the dimension uncorrected and cause spurious address changes. Missing and short codes
    are not reported.
    """
    codes = read_address_columns(spark, data_dir, ["cnpj", "cep"]).withColumn(
        "postalcode", normalize_postal_code("cep")
    )
    malformed = codes.filter(col("postalcode").rlike("[^a-zA-Z0-9]"))
    return malformed.groupBy("source", "cnpj", "postalcode").agg(
        count("*").alias("row_count")
    )


def approx_frequent_address_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in raw addresses in one pass, using a fixed-size sketch and no shuffle of words.

    Useful for finding street types and abbreviations that the cleaning rules do not handle yet.
    """
    addresses = read_address_columns(spark, data_dir, ["endereco"])
    words = addresses.select(
        explode(regexp_extract_all("endereco", lit("[^ ,]+"), 0)).alias("word")
    )
    top_k = int(1 / FREQUENT_WORD_SHARE) * 2
    # Merge sketches in two stages so that no single task has to merge the sketches of all the others.
    partial_sketches = words.groupBy(spark_partition_id() % get_task_count(spark)).agg(
        count("*").alias("words"),
        expr(f"approx_top_k_accumulate(word, {MAX_TRACKED_WORDS}) AS sketch"),
    )
    # Without a grouping key, Spark fails on a partition that has no sketch to merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("words").alias("words"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_WORDS}) AS sketch"),
    )
    top_words = expr(f"approx_top_k_estimate(sketch, {top_k})")
    estimates = merged.select("words", inline(top_words).alias("word", "occurrences"))
    return estimates.filter(
        col("occurrences") >= col("words") * FREQUENT_WORD_SHARE
    ).drop("words")
