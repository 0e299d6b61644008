"""Builders for small test input rows, files and tables."""

from __future__ import annotations

import io
import json
import tarfile
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lastro.operators.combine import tagged_union
from lastro.schemas.feeds import BANKS, Feed
from lastro.schemas.inputs import INPUT_TABLES
from lastro.schemas.spec import TableSpec
from lastro.schemas.statements import LINE_ITEMS
from lastro.sources.reports import REPORT_FOOTER

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,2)": pa.decimal128(20, 2),
    "binary": pa.binary(),
}

_ids = count(1)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in spec.types.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema of the form `name type, name type`."""
    spec = TableSpec("rows", dict(column.split() for column in ddl.split(", ")))
    return make_df(
        spark, spec, (dict(zip(spec.columns, row, strict=True)) for row in rows)
    )


def head_offices(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of staged bank rows, tagged as in the union of head office feeds."""
    return tagged_union({BANKS.name: make_df(spark, BANKS.table, rows)})


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> Path:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return folder


def append_part_file(folder: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a table directory, such as a streaming source."""
    table_folder = folder / f"{spec.name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows), table_folder / f"part-{next(_ids)}.parquet"
    )


def make_office(
    cnpj: str | None, load_time: str | None, street: str = "RUA A, 1", **columns
) -> dict:
    return {
        "cnpj": cnpj,
        "data": load_time and datetime.fromisoformat(load_time),
        "endereco": street,
        **columns,
    }


def make_entity(
    root: str | None, snapshot_date: str | None, name: str = "BANCO A", **columns
) -> dict:
    return {
        "cnpj_raiz": root,
        "codigo_cadastro_bacen": f"Z{root}",
        "data": snapshot_date,
        "nome_entidade": name,
        **columns,
    }


def statement(code: str | None, period: str | None, **values) -> dict:
    """Build a statement row. Pass measures by line item code, such as `a1=10`, and descriptors by column name."""
    amounts = {
        LINE_ITEMS[line]: None if v is None else Decimal(str(v))
        for line, v in values.items()
        if line in LINE_ITEMS
    }
    return {
        "codigo": code,
        "data": period,
        "instituicao": f"BANCO {code}",
        **values,
        **amounts,
    }


def make_reply(
    feed: Feed,
    fetch_time: str,
    records: Sequence[Mapping] = (),
    as_of: str | None = None,
    **columns,
) -> dict:
    """Build a valid API response row, mapping the records' column names to API field names."""
    api_records = [
        {feed.fields.get(column, column): value for column, value in row.items()}
        for row in records
    ]
    return {
        "response_id": next(_ids),
        "entity_set": feed.entity_set,
        "as_of_date": as_of and date.fromisoformat(as_of),
        "row_cap": 100,
        "fetched_at": datetime.fromisoformat(fetch_time),
        "http_status": 200,
        "body": json.dumps({"value": api_records}),
        **columns,
    }


def make_report_text(*lines: str, footer: bool = True) -> str:
    return (
        "\n".join(
            [
                "title",
                "header",
                "subheader",
                *lines,
                *([REPORT_FOOTER, "b1;legend"] if footer else []),
            ]
        )
        + "\n"
    )


def report_line(code: str, period: str = "03/2024", net_income: str = "1,00") -> str:
    amounts = [net_income if line == "j" else "0" for line in LINE_ITEMS]
    return ";".join([f"BANCO {code}", code, *[""] * 8, period, *amounts])


def download(
    download_time: str,
    content: str,
    name: str = "dados_03-2024.csv",
    folder: str = "lote",
) -> dict:
    timestamp = datetime.fromisoformat(download_time)
    return {
        "file_id": next(_ids),
        "folder": folder,
        "file_name": name,
        "downloaded_at": timestamp,
        "content": content,
    }


def make_payment_line(
    rowid: object, payment_code: str = "TAG", vehicle_code: str = "VC001"
) -> str:
    return f"{rowid:>7}{'':50}{payment_code:3}{vehicle_code}"


def make_toll_file(delivery_id: int, name: str, content: str) -> dict:
    return {
        "toll_file_id": next(_ids),
        "delivery_id": delivery_id,
        "file_name": name,
        "content": content,
    }


def zip_archive(members: Iterable[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for path, data in members:
            archive.writestr(path, data)
    return buffer.getvalue()


def tar_archive(members: Iterable[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for path, data in members:
            header = tarfile.TarInfo(path)
            header.size = len(data)
            archive.addfile(header, io.BytesIO(data))
    return buffer.getvalue()
