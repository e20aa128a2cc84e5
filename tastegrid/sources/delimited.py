"""Parse headerless delimited text against a declared schema using built-in expressions.

Spark's CSV reader is not used because it interprets quotes and accepts 'NaN', '1e3' and '4f' as
numbers. Here a field is the literal text between two separators, and numbers are plain ASCII.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructType

from tastegrid.runtime.staging import temporary
from tastegrid.sources.versioned import Destination, VersionedTable, write_by_condition

SEPARATOR = "::"
ENCODINGS = ("UTF-8", "ISO-8859-1")

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_lines(
    lines: DataFrame, schema: str, *, sep: str = SEPARATOR, strict: bool = False
) -> DataFrame:
    """Parse `line_text` into typed columns and add `is_good`, which is true if none is null.

    Missing fields and invalid or out-of-range numbers become null. Strings are kept verbatim, and
    extra fields are ignored. With `strict`, a malformed line fails the job.
    """
    struct_type = StructType.fromDDL(schema)
    parsed = _with_typed_fields(lines, struct_type, sep).drop("_fields")
    is_valid = _all_of([F.col(name).isNotNull() for name in struct_type.names])
    return _with_validity_flag(parsed, is_valid, strict)


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    sep: str = SEPARATOR,
    encoding: str = "UTF-8",
    strict: bool = False,
) -> DataFrame:
    """Read text files into `file`, `line_text`, the schema's columns and `is_good`.

    Files are treated as tables: empty lines are skipped, empty fields become null, and a valid line
    has exactly as many fields as the schema. With `strict`, a malformed line fails the job.
    """
    struct_type = StructType.fromDDL(schema)
    parsed = _with_typed_fields(_read_lines(spark, path, encoding), struct_type, sep)
    checks = [F.is_valid_utf8("line_text"), F.size("_fields") == len(struct_type)]
    checks += [
        F.col(name).isNotNull() | (F.get("_fields", index) == "")
        for index, name in enumerate(struct_type.names)
    ]
    string_cols = [
        field.name for field in struct_type if isinstance(field.dataType, StringType)
    ]
    return (
        _with_validity_flag(parsed, _all_of(checks), strict)
        .withColumns({name: F.nullif(name, F.lit("")) for name in string_cols})
        .withColumn("line_text", F.make_valid_utf8("line_text"))
        .drop("_fields")
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows with their typed columns and source metadata."""
    return parsed.filter("is_good").drop("line_text", "is_good")


@contextmanager
def good_and_bad(
    parsed: DataFrame, schema: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse once and yield the valid rows and the raw invalid lines, both with source metadata."""
    compact_df = parsed.withColumn(
        "line_text", F.when(~F.col("is_good"), F.col("line_text"))
    )
    with temporary(compact_df) as staged_df:
        invalid_df = staged_df.filter("NOT is_good").drop(
            "is_good", *StructType.fromDDL(schema).names
        )
        yield select_valid_rows(staged_df), invalid_df


def write_valid_and_invalid(
    parsed: DataFrame,
    schema: str,
    valid_table: VersionedTable,
    invalid_table: VersionedTable,
    *,
    without: Sequence[str] = (),
    batch_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write the `good_and_bad` split in one pass, dropping `without` columns from valid rows."""
    valid_cols = select_valid_rows(parsed).drop(*without).columns
    invalid_cols = parsed.drop("is_good", *StructType.fromDDL(schema).names).columns
    destinations = Destination(valid_table, valid_cols), Destination(
        invalid_table, invalid_cols
    )
    return write_by_condition(parsed, F.col("is_good"), *destinations, batch_id)


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    # The text reader preserves each line's raw bytes, so they can be decoded afterwards.
    text = F.col("value")
    if encoding != "UTF-8":
        text = F.decode(text.cast("binary"), encoding)
    lines = spark.read.text(path).filter(F.col("value") != "")
    return lines.select(
        F.col("_metadata.file_path").alias("file"), text.alias("line_text")
    )


def _with_typed_fields(lines: DataFrame, schema: StructType, sep: str) -> DataFrame:
    typed_cols = []
    for index, field in enumerate(schema):
        value = F.get("_fields", index)
        if isinstance(field.dataType, IntegralType):
            value = F.when(value.rlike(_INTEGER_PATTERN), value)
        elif isinstance(field.dataType, FractionalType):
            is_finite = F.abs(value.try_cast(field.dataType)) < math.inf
            value = F.when(value.rlike(_DECIMAL_PATTERN) & is_finite, value)
        typed_cols.append(value.try_cast(field.dataType).alias(field.name))
    # Splitting on a single character avoids a regex. A newline is safe, as no line contains one.
    normalized = F.replace("line_text", F.lit(sep), F.lit("\n"))
    split_df = lines.withColumn("_fields", F.split(normalized, "\n", len(schema) + 1))
    # The generator blocks predicate pushdown, so each line is split and validated only once.
    return split_df.select("*", F.inline(F.array(F.struct(*typed_cols))))


def _all_of(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _with_validity_flag(parsed: DataFrame, is_valid: Column, strict: bool) -> DataFrame:
    flagged_df = parsed.withColumn("is_good", is_valid)
    if not strict:
        return flagged_df
    error_expr = F.raise_error(
        F.concat(F.lit("malformed line: "), F.make_valid_utf8("line_text"))
    )
    return flagged_df.filter(F.when(F.col("is_good"), True).otherwise(error_expr))
