"""Alignment and traffic reports for unpacked toll deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    upper,
    when,
    zeroifnull,
)

from lastro.functions.columns import eval_each_once
from lastro.functions.text import trimmed
from lastro.plans.tolls.deliveries import (
    LAYOUTS,
    group_files_by_delivery,
    parse_typed_columns,
)
from lastro.schemas.tolls import PAYMENT_ROWID_SPAN, TOLL_FILES, VEHICLE_HEADERS
from lastro.sources.tables import read_table
from lastro.sources.text_tables import zip_file_rows, zip_file_rows_with_counts

ROWID_LAYOUTS = {
    "vehicles": replace(
        LAYOUTS["vehicles"], columns={"vehicle_rowid": VEHICLE_HEADERS["rowid"]}
    ),
    "plazas": replace(
        LAYOUTS["plazas"], columns={"plaza_rowid": VEHICLE_HEADERS["rowid"]}
    ),
    "payments": replace(
        LAYOUTS["payments"], columns={"payment_rowid": PAYMENT_ROWID_SPAN}
    ),
}


def toll_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row id mismatches across the three files of each delivery.

    From the first mismatch onward, a positional join mixes different passages. A missing file has a null row count.
    """
    rowids_df = zip_file_rows_with_counts(
        group_files_by_delivery(read_table(spark, data_dir, TOLL_FILES)), ROWID_LAYOUTS
    )
    in_all_files = col("line_no") <= least(*map(zeroifnull, ROWID_LAYOUTS))
    vehicle, plaza, payment = map(
        trimmed, ("vehicle_rowid", "plaza_rowid", "payment_rowid")
    )
    misaligned_at = when(
        ~(in_all_files & vehicle.eqNullSafe(plaza) & plaza.eqNullSafe(payment)),
        col("line_no"),
    )
    audit_df = rowids_df.groupBy("delivery_id", *ROWID_LAYOUTS).agg(
        count(misaligned_at).cast("int").alias("misaligned"),
        F.min(misaligned_at).alias("first_misaligned"),
    )
    return audit_df.withColumnsRenamed(
        {"vehicles": "vehicle_rows", "plazas": "plaza_rows", "payments": "payment_rows"}
    )


def toll_plaza_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages, distinct vehicles, axles and vehicle types by plaza, passage date and payment code.

    Passages without a valid time and plaza are dropped. Those without a payment row are grouped under a null code.
    """
    parsed_df = parse_typed_columns(
        zip_file_rows(
            group_files_by_delivery(read_table(spark, data_dir, TOLL_FILES)), LAYOUTS
        )
    )
    projection = eval_each_once(
        "plaza_id",
        "passage_time",
        "payment_code",
        "vehicle_number",
        "axles",
        "vehicle_type",
    )
    passages_df = parsed_df.select(projection).filter(
        "plaza_id IS NOT NULL AND passage_time IS NOT NULL"
    )
    return passages_df.groupBy(
        "plaza_id", col("passage_time").cast("date").alias("day"), "payment_code"
    ).agg(
        count("*").alias("passages"),
        count_distinct("vehicle_number").alias("vehicles"),
        zeroifnull(F.sum("axles")).alias("axles"),
        count_distinct(upper(trimmed("vehicle_type"))).alias("vehicle_types"),
    )
