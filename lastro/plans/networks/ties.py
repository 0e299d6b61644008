"""Credit union hierarchies, economic groups and clusters of institutions with shared contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, explode, length, lit, lower

from lastro.functions.tax_ids import tax_root
from lastro.functions.text import trimmed
from lastro.operators.dedup import max_row_per_key
from lastro.operators.graph import find_connected_components, resolve_hierarchy
from lastro.schemas.feeds import CREDIT_UNIONS
from lastro.sources.tables import read_head_offices, read_statements, read_table


def credit_union_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each credit union's current parent, top-level ancestor and descendants.

    Cycles and chains that end at an unlisted parent are flagged in `status`.
    """
    credit_unions = read_table(spark, data_dir, CREDIT_UNIONS.table).withColumn(
        "node", tax_root("cnpj")
    )
    latest = max_row_per_key(
        credit_unions.filter("node IS NOT NULL"), ["node"], ["data", "filiacao"]
    )
    hierarchy = resolve_hierarchy(
        latest.select("node", tax_root("filiacao").alias("parent"))
    )
    return hierarchy.withColumnsRenamed(
        {"node": "root", "parent": "parent_root", "top": "top_root"}
    )


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institutions that ever shared a financial or prudential conglomerate.

    One row per institution. Links are transitive, and each group is identified by its smallest root.
    """
    groups = _cluster_by_shared_values(
        read_statements(spark, data_dir),
        "codigo",
        financial=trimmed("codigo_conglomerado_financeiro"),
        prudential=trimmed("codigo_conglomerado_prudencial"),
    )
    return groups.toDF("root", "group_root", "group_size")


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institutions that ever reported the same e-mail address or phone number.

    Clusters suggest common owners or accountants. One row per institution; the cluster id is its smallest root.
    """
    area_code = trimmed("ddd")
    # Prefix the area code's length so that (11, 2345) and (112, 345) do not collide.
    phone = concat(
        length(area_code).cast("string"), lit(":"), area_code, trimmed("telefone")
    )
    clusters = _cluster_by_shared_values(
        read_head_offices(spark, data_dir),
        "cnpj",
        email=lower(trimmed("email")),
        phone=phone,
    )
    return clusters.toDF("root", "cluster_root", "cluster_size")


def _cluster_by_shared_values(
    df: DataFrame, id_column: str, **attributes: Column
) -> DataFrame:
    """Find connected components of tax roots linked by shared values. Values of different attributes never match."""
    tokens = array(
        *(concat(lit(f"{name}:"), value) for name, value in attributes.items())
    )
    nodes = df.withColumn("node", tax_root(id_column)).filter("node IS NOT NULL")
    return find_connected_components(
        nodes.select("node", explode(tokens).alias("token"))
    )
