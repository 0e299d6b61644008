"""Validity and referential integrity checks on tax IDs, the join key across all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lastro.functions.columns import eval_once
from lastro.functions.tax_ids import (
    branch_code,
    compute_check_digits,
    head_office_tax_id,
    tax_root,
)
from lastro.operators.combine import union_all
from lastro.plans.companies.registry import with_root_and_day
from lastro.schemas.feeds import BRANCHES
from lastro.schemas.statements import STATEMENTS
from lastro.sources.tables import (
    read_address_columns,
    read_registry,
    read_statements,
    read_table,
)


def get_registered_roots(registry: DataFrame) -> DataFrame:
    """Return the distinct non-null `root` values across all registry snapshots."""
    return (
        registry.select(tax_root("cnpj_raiz").alias("root"))
        .filter("root IS NOT NULL")
        .distinct()
    )


def complete_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each institution code in the registry and statements to its padded tax root and head-office tax ID.

    The sources pad their codes differently, so this provides a common join key. Malformed codes produce nulls.
    """
    codes_df = union_all(
        [
            read_registry(spark, data_dir).select(col("cnpj_raiz").alias("code")),
            read_statements(spark, data_dir).select(col("codigo").alias("code")),
        ]
    )
    roots_df = (
        codes_df.filter("code IS NOT NULL")
        .distinct()
        .withColumn("root", tax_root("code"))
    )
    return roots_df.withColumn("cnpj", head_office_tax_id("root"))


def tax_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared tax IDs that differ from their root's computed head-office ID, with first and last seen dates.

    The warehouse uses the computed ID, so a lookup by declared ID would miss these companies.
    """
    declared_df = (
        with_root_and_day(read_registry(spark, data_dir))
        .groupBy("root", col("cnpj").alias("declared"))
        .agg(
            count("*").alias("row_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    computed_df = declared_df.select(
        eval_once(head_office_tax_id("root")).alias("computed"), "*"
    )
    return computed_df.filter("computed != declared").drop("root")


def roots_with_several_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax roots with more than one declared tax ID in the registry.

    Each root should have exactly one. Raw values are compared, so IDs that differ only in punctuation are distinct.
    """
    declared_df = (
        read_registry(spark, data_dir)
        .select(tax_root("cnpj_raiz").alias("root"), "cnpj")
        .dropna()
        .distinct()
    )
    counts_df = declared_df.groupBy("root").agg(
        count("*").alias("tax_ids"),
        F.min("cnpj").alias("least_tax_id"),
        F.max("cnpj").alias("greatest_tax_id"),
    )
    return counts_df.filter("tax_ids > 1")


def branch_check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branches whose declared check digits are missing or incorrect.

    A failed check usually indicates a typo in the ID, so the branch may be recorded under the wrong key.
    """
    declared_df = (
        read_table(spark, data_dir, BRANCHES.table)
        .groupBy(
            tax_root("cnpj").alias("root"),
            branch_code("sequencial_cnpj").alias("branch_code"),
            col("digitos_verificadores_cnpj").alias("declared"),
        )
        .agg(count("*").alias("row_count"))
    )
    computed_df = declared_df.withColumn(
        "expected", eval_once(compute_check_digits("root", "branch_code"))
    )
    invalid_df = computed_df.filter(
        "expected IS NOT NULL AND NOT declared <=> expected"
    )
    return invalid_df.select("root", "branch_code", "declared", "expected", "row_count")


def orphan_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax roots that are referenced by a feed or the statements but never appear in the registry.

    Their rows will not join to the company dimension, so run this before building the star schema.
    """
    statements = read_statements(spark, data_dir).selectExpr(
        f"'{STATEMENTS.name}' AS source", "codigo AS cnpj"
    )
    references_df = read_address_columns(spark, data_dir, ["cnpj"]).unionByName(
        statements
    )
    counts_df = references_df.groupBy("source", tax_root("cnpj").alias("root")).agg(
        count("*").alias("row_count")
    )
    registered_roots_df = get_registered_roots(read_registry(spark, data_dir))
    return (
        counts_df.filter("root IS NOT NULL")
        .join(registered_roots_df, "root", "left_anti")
        .select(counts_df.columns)
    )
