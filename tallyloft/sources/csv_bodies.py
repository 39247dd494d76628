"""Parse CSV files from a landing table with one row per file: ``file_id`` and ``body``.

Each file is either loaded or rejected in full. Bodies are split into chunks and repartitioned
before their lines are parsed, so one very large file does not cause a straggler task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyloft.functions.text import equals_ignoring_case, is_full_match, split_lines
from tallyloft.operators.conform import max_length
from tallyloft.operators.rows import filter_without_pushdown
from tallyloft.session import get_shuffle_partitions
from tallyloft.sources.batch import Batch, Source
from tallyloft.storage import materialize

Header = Literal["none", "always", "detect"]

LINES_PER_CHUNK = 5000

# Required format for each data type. A cast alone would also accept surrounding whitespace, a
# truncated timestamp or a time zone. Other types just must not have surrounding whitespace.
_FIELD_PATTERNS = (
    (IntegralType, r"[+-]?\d+"),
    (DateType, r"\d{4}-\d\d-\d\d"),
    (TimestampNTZType, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"),
)
_UNPADDED_PATTERN = r"\S(?:.*\S)?"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options. Empty lines are always skipped.

    ``header`` controls whether the first line is treated as data (``none``), skipped (``always``),
    or skipped if it matches the column names case-insensitively (``detect``).

    With ``quoting``, fields may be double-quoted and an empty field is null; ``""`` is an empty
    string only in string columns, as in this library's exports. Without ``quoting``, lines are
    split on every comma, quotes are literal characters and empty strings are preserved.
    """

    header: Header = "none"
    quoting: bool = True


def csv_body_source(files_df: DataFrame, dialect: Dialect = Dialect()) -> Source:
    """Return a loader source that parses each file once and keeps only fully valid files."""

    def read_batch(schema: StructType) -> Batch:
        lines_df = materialize(
            parse_lines(files_df, schema, dialect).drop("line"), "lines"
        )
        rejected_df = materialize(
            find_rejected_files(lines_df.filter(F.isnotnull("problem"))),
            "refused-files",
        )
        intake_df = files_df.select("file_id").join(rejected_df, "file_id", "left")
        return Batch(
            lines_df.join(rejected_df, "file_id", "anti").select("row.*"), intake_df
        )

    return read_batch


def parse_lines(
    files_df: DataFrame, columns: StructType, dialect: Dialect
) -> DataFrame:
    """Parse data lines into ``file_id``, ``line_no``, ``line``, a ``row`` struct and ``problem``.

    ``problem`` is null, ``field_count``, or ``<column>_too_long`` or ``<column>_invalid`` for the
    first invalid column. Line numbers start at 1 and include the header and empty lines. A file
    with a null body produces one row with ``problem`` set to ``no_body``.
    """
    raw_fields = [(F.col(f"text{index}"), field) for index, field in enumerate(columns)]
    row = F.struct(
        *(
            value.try_cast(_field_type(field)).alias(field.name)
            for value, field in raw_fields
        )
    )
    error_code = F.coalesce(
        F.when(F.isnull("line"), "no_body").when(
            F.size("fields") != len(columns), "field_count"
        ),
        *(_validate_field(value, field) for value, field in raw_fields),
    )
    is_skipped = (F.col("line") == "") | _is_header(columns, dialect.header)
    return (
        _numbered_lines(files_df)
        .filter(F.isnull("line") | ~is_skipped)
        .withColumn("fields", _split_fields(F.col("line"), dialect))
        .withColumns(
            {
                f"text{i}": _unquote_field(F.get("fields", i), dialect)
                for i in range(len(columns))
            }
        )
        .select(
            "file_id", "line_no", "line", row.alias("row"), error_code.alias("problem")
        )
    )


def filter_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines from :func:`parse_lines` that failed validation."""
    return filter_without_pushdown(lines_df.drop("row"), F.isnotnull("problem"))


def find_rejected_files(lines_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the first ``problem`` and its line number per invalid file and ``group_columns``."""
    return (
        filter_invalid_lines(lines_df)
        .groupBy("file_id", *group_columns)
        .agg(F.min(F.struct("line_no", "problem")).alias("first"))
        .select("file_id", "first.problem", "first.line_no", *group_columns)
    )


def _numbered_lines(files_df: DataFrame) -> DataFrame:
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
    )
    line_no = F.col("piece_no") * LINES_PER_CHUNK + F.col("index") + 1
    return (
        files_df.select("file_id", split_lines(F.col("body")).alias("lines"))
        .select("file_id", F.posexplode_outer(chunks).alias("piece_no", "piece"))
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "piece_no"
        )
        .select(
            "file_id", "piece_no", F.posexplode_outer("piece").alias("index", "line")
        )
        .select("file_id", line_no.alias("line_no"), "line")
    )


def _is_header(columns: StructType, header_mode: Header) -> Column:
    conditions = {
        "none": F.lit(False),
        "always": F.lit(True),
        "detect": equals_ignoring_case(F.col("line"), ",".join(columns.fieldNames())),
    }
    return (F.col("line_no") == 1) & conditions[header_mode]


def _split_fields(line: Column, dialect: Dialect) -> Column:
    simple_split = F.split(line, ",")
    if not dialect.quoting:
        return simple_split
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_PATTERN}|[^,]*),")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def _unquote_field(value: Column, dialect: Dialect) -> Column:
    if not dialect.quoting:
        return value
    unquoted = F.replace(
        value.substr(F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = value.startswith('"') & is_full_match(value, _QUOTED_PATTERN)
    return F.when(is_quoted, unquoted).when(value != "", value)


def _field_type(field: StructField) -> DataType:
    return field.dataType if max_length(field) is None else StringType()


def _validate_field(value: Column, field: StructField) -> Column:
    if (limit := max_length(field)) is not None:
        return F.when(F.length(value) > limit, f"{field.name}_too_long")
    if isinstance(field.dataType, StringType):
        return F.lit(None)
    patterns = (
        pattern
        for dtype, pattern in _FIELD_PATTERNS
        if isinstance(field.dataType, dtype)
    )
    is_valid = is_full_match(value, next(patterns, _UNPADDED_PATTERN))
    is_valid &= value.try_cast(field.dataType).isNotNull()
    return F.when((value != "") & ~is_valid, f"{field.name}_invalid")
