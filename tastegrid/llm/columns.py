"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def array_literal(value: list, data_type: str) -> Column:
    """Build a single array literal from a list of any length and nesting depth."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row.

    Spark would otherwise re-evaluate it for every array element inside a higher-order function.
    """
    return F.transform(F.array(value), func)[0]


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the `row` struct and append `extra_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    columns = {name: F.col("row")[name] for name in names} | extra_cols
    return df.select(*(column.alias(name) for name, column in columns.items()))
