"""Geographic reports on head-office relocations and branch networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    struct,
    upper,
    xxhash64,
    year,
)

from lastro.functions.columns import eval_each_once
from lastro.functions.dates import parse_day
from lastro.functions.tax_ids import branch_code, tax_root
from lastro.functions.text import trimmed
from lastro.operators.dedup import max_row_per_key
from lastro.operators.history import START_DATE_COLUMN
from lastro.plans.addresses.dimension import build_head_office_history
from lastro.plans.ingest.staging import BRANCH_KEY, screen_branches
from lastro.schemas.feeds import BRANCHES
from lastro.sources.tables import read_head_offices, read_table

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def count_relocations(versions: DataFrame) -> DataFrame:
    """Count head-office relocations by year, origin and destination. Versions without a city or state are skipped."""
    locations_df = versions.select(
        "cnpj",
        START_DATE_COLUMN,
        trimmed("state").alias("to_state"),
        trimmed("city").alias("to_city"),
    )
    window = Window.partitionBy("cnpj").orderBy(START_DATE_COLUMN)
    transitions_df = locations_df.dropna(subset=["to_state", "to_city"]).withColumns(
        {
            "from_state": lag("to_state").over(window),
            "from_city": lag("to_city").over(window),
        }
    )
    return (
        transitions_df.filter("from_state != to_state OR from_city != to_city")
        .groupBy(
            year(START_DATE_COLUMN).alias("year"),
            "from_state",
            "from_city",
            "to_state",
            "to_city",
        )
        .agg(count("*").alias("moves"), count_distinct("cnpj").alias("institutions"))
    )


def head_office_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count head-office relocations between each pair of cities per year.

    Address changes within a city are ignored. Returning to a previous city counts as another relocation.
    """
    return count_relocations(
        build_head_office_history(read_head_offices(spark, data_dir))
    )


def branch_network_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's branch count, institution count and market leader, using each branch's latest location.

    The leader is the institution with the most branches in the city. Ties are broken by the lowest tax root.
    """
    parsed_columns = eval_each_once(
        tax_root("cnpj").alias("root"),
        branch_code("sequencial_cnpj").alias("branch_code"),
        parse_day("data").alias("day"),
        trimmed("cod_ibge_municipio").alias("city_code"),
    )
    locations_df = (
        read_table(spark, data_dir, BRANCHES.table).select(parsed_columns).dropna()
    )
    latest_df = max_row_per_key(
        locations_df, ["root", "branch_code"], ["day", "city_code"]
    )
    branch_counts_df = latest_df.groupBy("city_code", "root").agg(
        count("*").alias("size")
    )
    return branch_counts_df.groupBy("city_code").agg(
        F.sum("size").alias("branches"),
        count("*").alias("institutions"),
        F.min(struct(-col("size"), "root"))["root"].alias("leader_root"),
        F.max("size").alias("leader_branches"),
    )


def approx_branches_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct branches per state and year, with an all-years rollup row (null year) per state.

    The rollup merges the yearly HyperLogLog sketches, so each branch counts once without shuffling all branch keys.
    """
    branches = screen_branches(read_table(spark, data_dir, BRANCHES.table)).accepted
    yearly_df = branches.groupBy(
        upper(trimmed("uf")).alias("state"), year("day").alias("year")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*BRANCH_KEY), HLL_LG_CONFIG_K).alias("sketch"),
    )
    return yearly_df.groupingSets([["state", "year"], ["state"]], "state", "year").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("branches"),
    )
