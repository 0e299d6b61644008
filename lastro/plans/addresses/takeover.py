"""Migration of an address dimension built by a legacy tool, without access to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastro.functions.text import is_filled
from lastro.operators.combine import salted_join
from lastro.operators.history import START_DATE_COLUMN
from lastro.operators.numbering import get_max_id
from lastro.operators.quality import ValidationResult, validate_rows
from lastro.plans.addresses.dimension import INHERITED_WATERMARKS, LOADS
from lastro.runtime import materialize
from lastro.schemas.rejects import REJECTED_VERSIONS
from lastro.schemas.star import ADDRESS_HISTORY
from lastro.sinks.load_log import get_watermark
from lastro.warehouse import Warehouse


def validate_versions(versions: DataFrame) -> ValidationResult:
    """Split legacy versions into accepted and rejected rows. Only the highest ID per key and start date is accepted."""
    version_key = [*ADDRESS_HISTORY.key, START_DATE_COLUMN]
    with_max_id_df = salted_join(
        versions,
        versions.groupBy(*version_key).agg(F.max("id").alias("latest")),
        version_key,
    )
    return validate_rows(
        materialize(with_max_id_df),
        {
            "no id": col("id").isNotNull(),
            "no tax root": is_filled("cnpj"),
            "no start date": col(START_DATE_COLUMN).isNotNull(),
            "superseded on the same day": col("id") == col("latest"),
        },
    )


def migrate_address_dimension(
    versions: DataFrame, load_log: DataFrame, warehouse: Warehouse
) -> None:
    """Initialise the warehouse's address dimension from legacy versions and their load log.

    Versions keep their IDs and addresses, and each is closed where the next begins. Invalid versions are quarantined
    and their IDs are not reused. Incremental loads then resume from the log's watermarks and never modify dates on or
    before them. The migration is idempotent and never overwrites a dimension that was built by this pipeline.
    """
    watermark_table = warehouse.table(INHERITED_WATERMARKS)
    if not warehouse.addresses.versions.exists():
        versions, load_log = materialize(versions), materialize(load_log)
        valid_df, rejected_df = validate_versions(versions)
        warehouse.table(REJECTED_VERSIONS).replace(rejected_df)
        watermarks = [
            (address_type, watermark)
            for address_type, target in LOADS.items()
            if (watermark := get_watermark(load_log, target))
        ]
        watermark_table.replace(
            warehouse.spark.createDataFrame(
                watermarks, INHERITED_WATERMARKS.ddl
            ).repartition(1)
        )
        warehouse.addresses.inherit(valid_df, get_max_id(versions))
    elif not watermark_table.exists():
        raise FileExistsError(f"{warehouse.root} has an address dimension of its own.")
    for address_type, watermark in watermark_table.read().take(len(LOADS)):
        warehouse.log.record(LOADS[address_type], watermark)
