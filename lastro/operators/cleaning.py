"""Table-level address and text cleaning. All transformations are projections, with no shuffles or Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, length, ltrim, substr, when

from lastro.functions import addresses
from lastro.functions.columns import eval_once
from lastro.functions.text import fold, non_empty, normalize


def split_addresses(df: DataFrame, column: str = "endereco") -> DataFrame:
    """Add `expanded` (the address with its street type spelled out) and split it into `head`, `number_text` and `tail`.

    If there is no house number, `head` is the whole address and the other two parts are null.
    """
    has_number = col("number_text").isNotNull()
    head = when(
        has_number, addresses.extract_text_before_number("expanded", "_rule")
    ).otherwise(col("expanded"))
    return (
        df.withColumn("expanded", eval_once(addresses.expand_street_type(column)))
        .withColumn("_rule", addresses.match_house_number_rule("expanded"))
        .withColumn(
            "number_text", non_empty(addresses.number_text("expanded", "_rule"))
        )
        .withColumn("head", head)
        .withColumn(
            "tail", substr("expanded", length("head") + length("number_text") + 1)
        )
        .drop("_rule")
    )


def standardize_addresses(df: DataFrame) -> DataFrame:
    """Add the warehouse's seven address columns to staged rows.

    Any text after the house number is prepended to the complement.
    """
    complement = concat_ws(
        " - ",
        non_empty(addresses.strip_leading_symbols("tail")),
        non_empty("complemento"),
    )
    address_cols = {
        "street": addresses.strip_trailing_symbols(ltrim("head")),
        "complement": complement,
        "number": addresses.house_number("number_text"),
        "neighborhood": col("bairro"),
        "city": col("municipio"),
        "state": col("uf"),
        "postalcode": addresses.normalize_postal_code("cep"),
    }
    folded_cols = {
        column: fold(column) for column in ("street", "complement", "city", "state")
    }
    return (
        split_addresses(df)
        .withColumns(address_cols)
        .withColumns(folded_cols)
        .drop("expanded", "head", "number_text", "tail")
    )


def normalize_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim and `fold` the given columns (all string columns by default), converting blank values to null."""
    if columns is None:
        columns = [column for column, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({column: normalize(column) for column in columns})
