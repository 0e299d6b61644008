"""Schemas for toll-road deliveries. Each has three files whose nth data rows describe the same passage."""

from __future__ import annotations

from lastro.schemas.spec import TableSpec

VEHICLE_FILE = "vehicle-data.csv"
PLAZA_FILE = "tollplaza-data.tsv"
PAYMENT_FILE = "payment-data.txt"

# A delivery is represented as one row, with each file's text in a column named after its file type.
DELIVERY_FILES = {
    "vehicles": VEHICLE_FILE,
    "plazas": PLAZA_FILE,
    "payments": PAYMENT_FILE,
}

# Maps output columns to source header names.
VEHICLE_HEADERS = {
    "rowid": "Rowid",
    "passage_time": "Timestamp",
    "vehicle_number": "Anonymized Vehicle number",
    "vehicle_type": "Vehicle type",
}
PLAZA_HEADERS = {
    "axles": "Number of axles",
    "plaza_id": "Tollplaza id",
    "plaza_code": "Tollplaza code",
}

# Maps output columns to (start, end) character positions in the fixed-width payment file, 1-based and inclusive.
PAYMENT_SPANS = {"payment_code": (58, 60), "vehicle_code": (61, 65)}
PAYMENT_ROWID_SPAN = (1, 7)

TOLL_ARCHIVES = TableSpec(
    "toll_archives",
    {
        "archive_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
)
TOLL_FILES = TableSpec(
    "toll_files",
    {
        "toll_file_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
)
