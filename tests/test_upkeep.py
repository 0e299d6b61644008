import shutil
from urllib.parse import urlparse

from lastro.plans.addresses.dimension import load_addresses
from lastro.schemas.tolls import DELIVERY_FILES, TOLL_FILES
from lastro.sources.tables import stream_table
from lastro.streaming.files import COMPLETED_DELIVERIES, PASSAGES, start_toll_deliveries
from lastro.upkeep import compact_warehouse
from tests.support.builders import (
    append_part_file,
    head_offices,
    make_office,
    make_payment_line,
    make_toll_file,
)
from tests.support.compare import collect_sorted
from tests.support.stops import stopped_before_commit


def test_deleting_expired_folders_after_compaction_preserves_data(spark, warehouse):
    for day in (1, 9):
        load_addresses(
            head_offices(spark, make_office("1", f"2024-01-0{day}", f"RUA A, {day}")),
            warehouse,
        )
    rows_before = collect_sorted(warehouse.addresses.read()), collect_sorted(
        warehouse.log.read()
    )
    expired_folders = compact_warehouse(warehouse)
    for folder in expired_folders:
        shutil.rmtree(urlparse(folder).path)
    assert expired_folders
    assert (
        collect_sorted(warehouse.addresses.read()),
        collect_sorted(warehouse.log.read()),
    ) == rows_before
    load_addresses(
        head_offices(spark, make_office("1", "2024-01-05", "RUA A, 5")), warehouse
    )
    assert collect_sorted(warehouse.addresses.read(), "id", "number") == [
        (1, 1),
        (2, 9),
        (3, 5),
    ]


def test_interrupted_stream_replays_batch_idempotently_after_compaction(
    spark, warehouse, tmp_path
):
    def ingest_delivery(delivery_id: int) -> None:
        append_part_file(
            tmp_path,
            TOLL_FILES,
            [
                make_toll_file(delivery_id, name, make_payment_line(1))
                for name in DELIVERY_FILES.values()
            ],
        )
        start_toll_deliveries(
            stream_table(spark, str(tmp_path), TOLL_FILES), warehouse
        ).awaitTermination()

    ingest_delivery(1)
    with stopped_before_commit(COMPLETED_DELIVERIES):
        ingest_delivery(2)
    for folder in compact_warehouse(warehouse):
        shutil.rmtree(urlparse(folder).path)
    assert len(warehouse.table(PASSAGES).folders()) == 1
    ingest_delivery(3)
    assert collect_sorted(warehouse.table(PASSAGES).read(), "delivery_id") == [
        (1,),
        (2,),
        (3,),
    ]
