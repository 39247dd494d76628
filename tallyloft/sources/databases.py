"""Extract tables from a relational database using partitioned JDBC reads."""

from __future__ import annotations

import os.path
import re
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyloft.operators.conform import conform_to_schema, select_fields

# String partition bounds use this many characters after the column's common prefix.
PREFIX_LENGTH = 3
# Bounds are interpolated into SQL, so they may only contain characters that need no escaping.
_SAFE_TEXT_PATTERN = r"[0-9A-Za-z_.:/@ -]+"


@dataclass(frozen=True)
class DatabaseTable:
    """A table in a source database.

    ``connection`` holds Spark's JDBC options, such as ``url``, ``user`` and ``password``. They are
    only passed to Spark. ``name`` is the table identifier in the database's SQL dialect, and
    ``columns`` is the schema to read, as a Spark DDL string.

    Reads are range-partitioned on ``slice_by``, which should be indexed. Unless ``bounds`` are
    given, the column is split into ``slices`` ranges: of equal width for numbers, and with similar
    row counts for strings. The outer ranges are unbounded and nulls get their own partition, so
    every row is read exactly once regardless of the bounds.
    """

    spark: SparkSession
    connection: Mapping[str, str] = field(repr=False)
    name: str
    columns: str
    slice_by: str
    slices: int = 8
    bounds: Sequence[int] | Sequence[str] = ()

    def snapshot(self) -> DataFrame:
        """Read the full table."""
        return self._read("1 = 1")

    def between(self, time_column: str, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range of ``time_column``, pushing the filter to the database."""
        column = self._quote(time_column)
        end_exclusive = end_date + timedelta(days=1)
        return self._read(
            f"{column} >= {_midnight_literal(start_date)} AND {column} < {_midnight_literal(end_exclusive)}"
        )

    def _read(self, condition: str) -> DataFrame:
        schema = StructType.fromDDL(self.columns)
        from_clause = f"FROM {self.name} WHERE {condition}"
        key = self._quote(self.slice_by)
        key_type = select_fields(schema, [self.slice_by])[0].dataType
        if isinstance(key_type, StringType):
            bounds = [
                _string_literal(bound)
                for bound in sorted(set(self.bounds or self._text_bounds(from_clause)))
            ]
            # The database collation may differ, so each partition excludes all preceding ones.
            lower_predicates = accumulate(
                (f"{key} >= {bound}" for bound in bounds), "{} AND {}".format
            )
        elif isinstance(key_type, NumericType):
            bounds = [
                f"{bound:d}"
                for bound in sorted(set(self.bounds or self._even_bounds(from_clause)))
            ]
            lower_predicates = (f"{key} >= {bound}" for bound in bounds)
        else:
            raise ValueError(f"{self.slice_by} must be a number or text to be sliced")
        upper_predicates = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
        predicates = [
            f"{key} IS NULL",
            *map(
                " AND ".join,
                zip([f"{key} IS NOT NULL", *lower_predicates], upper_predicates),
            ),
        ]
        return conform_to_schema(
            self._query(
                ", ".join(map(self._selected, schema)), from_clause, predicates
            ),
            schema,
        )

    def _text_bounds(self, from_clause: str) -> list[str]:
        """Return partition bounds at quantiles of a prefix histogram computed in the database."""
        key = self._quote(self.slice_by)
        min_max = self._query(
            f"MIN({key}) AS low, MAX({key}) AS high", from_clause
        ).first()
        length = (
            len(os.path.commonprefix([value or "" for value in min_max]))
            + PREFIX_LENGTH
        )
        prefix_clause = f"FROM (SELECT {self._prefix(key, length)} AS head {from_clause}) heads GROUP BY head"
        counts_df = self._query("head, COUNT(*) AS held", prefix_clause).toDF(
            "head", "held"
        )
        histogram = sorted(
            counts_df.filter(
                counts_df["head"].rlike(rf"\A{_SAFE_TEXT_PATTERN}\z")
            ).collect()
        )
        running_totals = list(accumulate(count for _, count in histogram))
        steps = range(1, self.slices) if histogram else ()
        return [
            histogram[
                bisect_right(running_totals, running_totals[-1] * n // self.slices)
            ][0]
            for n in steps
        ]

    def _prefix(self, expr: str, length: int) -> str:
        if self.connection["url"].startswith("jdbc:derby:"):
            # Derby records a warning for each value a cast truncates, which takes quadratic time.
            # Its SUBSTR cannot exceed the declared column width, so widen the column first.
            expr = f"SUBSTR(CAST({expr} AS VARCHAR(32672)), 1, {length})"
        return f"CAST({expr} AS CHAR({length}))"

    def _even_bounds(self, from_clause: str) -> list[int]:
        key = self._quote(self.slice_by)
        min_max = self._query(
            f"MIN({key}) AS low, MAX({key}) AS high", from_clause
        ).first()
        low, high = (int(value or 0) for value in min_max)
        return [
            low + (high - low + 1) * step // self.slices
            for step in range(1, self.slices)
        ]

    def _query(
        self, select_list: str, from_clause: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            "fetchsize": "10000",
            **{k: str(v) for k, v in self.connection.items()},
        }
        subquery = f"(SELECT {select_list} {from_clause}) extracted"
        return self.spark.read.jdbc(
            options["url"], subquery, predicates=predicates, properties=options
        )

    def _selected(self, column: StructField) -> str:
        name = self._quote(column.name)
        if isinstance(column.dataType, TimestampNTZType):
            # Read timestamps as strings, because JDBC would shift them to the JVM's time zone.
            return f"CAST({name} AS CHAR(29)) AS {name}"
        return name

    def _quote(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.connection["url"]).quoteIdentifier(column)


def _string_literal(bound: str) -> str:
    if not re.fullmatch(_SAFE_TEXT_PATTERN, bound):
        raise ValueError(f"the bound {bound!r} must match {_SAFE_TEXT_PATTERN}")
    return f"'{bound.rstrip()}'"


def _midnight_literal(day: date) -> str:
    return f"'{day.year:04d}-{day.month:02d}-{day.day:02d} 00:00:00'"
