"""Conform a batch to a table's declared schema."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
)
from pyspark.sql.types import StructField, StructType

from tallyloft.errors import LoadError
from tallyloft.functions.text import named

# Metadata keys under which Spark stores a column's VARCHAR(n) and DEFAULT clauses.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_DEFAULT_VALUE_KEY = "CURRENT_DEFAULT"


def max_length(field: StructField) -> int | None:
    """Return ``n`` for a field declared as ``VARCHAR(n)`` or ``CHAR(n)``, otherwise ``None``."""
    declared_type = field.metadata.get(
        _DECLARED_TYPE_KEY, field.dataType.simpleString()
    )
    length_match = re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type)
    return int(length_match[1]) if length_match else None


def select_fields(columns: StructType, names: Iterable[str]) -> StructType:
    """Select fields case-insensitively in the given order. Unknown names raise ``LoadError``."""
    fields_by_name = {field.name.lower(): field for field in columns}
    names = list(names)
    unknown = [name for name in names if name.lower() not in fields_by_name]
    if unknown:
        raise LoadError(
            f"unknown columns {unknown}; the table has {columns.fieldNames()}"
        )
    return StructType([fields_by_name[name.lower()] for name in names])


def filter_within_length_limits(df: DataFrame, columns: StructType) -> DataFrame:
    """Keep rows whose strings are within the length limits in ``columns``. Nulls are allowed."""
    limits = {field.name.lower(): max_length(field) for field in columns}
    for name in df.columns:
        if (limit := limits.get(name.lower())) is not None:
            df = df.filter(named(name).isNull() | (F.length(named(name)) <= limit))
    return df


def conform_to_schema(df: DataFrame, columns: StructType) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match the schema ``columns``.

    Names match case-insensitively. Extra columns are dropped, and missing ones get their default or
    null. Raises ``LoadError`` if no column matches. A value that is too long or cannot be cast
    losslessly fails the Spark job that reads it, rather than being truncated or set to null.
    """
    if {name.lower() for name in df.columns}.isdisjoint(
        name.lower() for name in columns.names
    ):
        raise LoadError(f"the batch has {df.columns}, and none of {columns.names}")
    return df.select(
        *(_conform_column(df, field).alias(field.name) for field in columns)
    )


def rename_by_position(df: DataFrame, columns: StructType) -> DataFrame:
    """Rename columns by position to match ``columns``. Extra columns raise ``LoadError``."""
    if len(df.columns) > len(columns):
        raise LoadError(
            f"the batch has {len(df.columns)} columns, and the table {len(columns)}"
        )
    return df.toDF(*columns.names[: len(df.columns)])


def columns_to_ddl(columns: StructType) -> str:
    """Return the names and types of ``columns`` as DDL, without constraints or defaults."""
    return StructType(
        [StructField(field.name, field.dataType) for field in columns]
    ).toDDL()


def _conform_column(df: DataFrame, target: StructField) -> Column:
    matches = [
        field for field in df.schema if field.name.lower() == target.name.lower()
    ]
    if not matches:
        return F.expr(target.metadata.get(_DEFAULT_VALUE_KEY, "NULL")).cast(
            target.dataType
        )
    if len(matches) > 1:
        raise LoadError(f"the batch has {len(matches)} columns named {target.name}")

    value = named(matches[0].name)
    if matches[0].dataType.simpleString() != target.dataType.simpleString():
        error_message = (
            f"a value of {target.name} is no valid {target.dataType.simpleString()}"
        )
        converted = _lossless_cast(value, matches[0].dataType, target.dataType)
        value = F.when(
            value.isNotNull(), F.coalesce(converted, F.raise_error(error_message))
        )
    limit = max_length(target)
    if limit is not None:
        # Spark's own VARCHAR check would silently trim spaces beyond the limit.
        error_message = f"a value of {target.name} is longer than {limit} characters"
        value = F.when(F.length(value) > limit, F.raise_error(error_message)).otherwise(
            value
        )
    return value


def _lossless_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to ``target``, returning null if that would lose digits or a time component.

    Rounding is allowed only when a fractional value is cast to a floating-point type.
    """
    converted = value.try_cast(target)
    if isinstance(source, (StringType, NullType)):
        check_type = {DecimalType: "double", DateType: "timestamp_ntz"}.get(
            type(target)
        )
    elif isinstance(target, (FloatType, DoubleType)):
        check_type = source if isinstance(source, IntegralType) else None
    else:
        check_type = (
            source if isinstance(target, (NumericType, BooleanType, DateType)) else None
        )
    if check_type is None:
        return converted
    return F.when(
        converted.try_cast(check_type) == value.try_cast(check_type), converted
    )
