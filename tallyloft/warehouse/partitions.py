"""Swap individual table partitions and find unreferenced table versions.

A table is partitioned by one date or integer column. Values are passed as strings, null as None.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DateType, IntegralType

from tallyloft import storage
from tallyloft.errors import LoadError
from tallyloft.functions.text import quote_name
from tallyloft.operators.conform import columns_to_ddl
from tallyloft.session import run_concurrently

if TYPE_CHECKING:
    from tallyloft.warehouse.tables import Table

# How Spark represents a null partition value in folder names and in the catalog.
_NULL_PARTITION_NAMES = ("__HIVE_DEFAULT_PARTITION__", "null")
# Up to this many partitions are looked up individually, so a small update avoids a full listing.
_MAX_INDIVIDUAL_LOOKUPS = 16


def replace_partitions(
    table: Table, rows: DataFrame, column: str, label: str = "v"
) -> list[str | None]:
    """Create ``table`` partitioned by ``column`` if missing; run :meth:`Table.replace_partitions`."""
    table.create_if_missing(columns_to_ddl(rows.schema), partitioned_by=column)
    if table.partition_column() != column:
        raise LoadError(f"{table} is not partitioned by {column}")
    return table.replace_partitions(rows, label=label)


def swap_partitions(
    table: Table, folder: str, drop_if_empty: Sequence[str | None]
) -> list[str | None]:
    """Point ``table`` at the partitions staged in ``folder`` and return their values.

    Partitions in ``drop_if_empty`` that have no staged data are dropped. Each partition changes
    atomically. If any change fails, all of them are rolled back.
    """
    column = table.partition_column()
    spark = table.spark
    if not isinstance(table.columns()[column].dataType, (DateType, IntegralType)):
        raise LoadError(
            f"the partition column {column} must be a date or a whole number"
        )
    if table.details()["type"] != "EXTERNAL":
        raise LoadError(
            f"{table} is a managed table, and dropping a partition would lose it"
        )
    partition_dirs = [name for name in storage.entries(spark, folder) if "=" in name]
    new_paths = {
        _parse_partition_value(name): f"{folder}/{name}" for name in partition_dirs
    }
    if not new_paths:
        storage.discard(spark, folder)
    values = _find_existing_partitions(table, column, {*new_paths, *drop_if_empty})
    locations = run_concurrently(
        spark, [partial(partition_location, table, column, value) for value in values]
    )
    old_paths = dict(zip(values, locations))
    try:
        _add_partitions(
            table,
            column,
            {value: new_paths[value] for value in new_paths.keys() - old_paths.keys()},
        )
        _set_partition_locations(
            table,
            column,
            {value: new_paths[value] for value in new_paths.keys() & old_paths.keys()},
        )
        _drop(table, column, old_paths.keys() - new_paths.keys())
    except Exception:
        _add_partitions(table, column, old_paths)
        _set_partition_locations(table, column, old_paths)
        _drop(table, column, new_paths.keys() - old_paths.keys())
        raise
    return list(new_paths)


def null_safe_isin(column: Column, values: Sequence) -> Column:
    """Build an ``isin`` predicate that allows null in ``values`` and supports partition pruning."""
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def partition_values(table: Table) -> list[str | None]:
    """Return all partition values of ``table``."""
    rows = table.spark.sql(f"SHOW PARTITIONS {table.sql_name}").collect()
    return [_parse_partition_value(row[0]) for row in rows]


def partition_location(table: Table, column: str, value: str | None) -> str:
    """Return the location of the partition for a value from :func:`partition_values`."""
    statement = (
        f"DESCRIBE EXTENDED {table.sql_name} {_partition_spec(column, value)} AS JSON"
    )
    return json.loads(table.spark.sql(statement).collect()[0][0])["location"]


def list_unreferenced_versions(table: Table) -> list[str]:
    """List the version folders that neither ``table`` nor any of its partitions references.

    Loads never delete earlier versions, since a running query may still read them. Pass this list
    to the retention job, and only while no load of the table is running.
    """
    locations = [table.details()["location"]]
    if column := table.partition_column():
        locations += [
            partition_location(table, column, value)
            for value in partition_values(table)
        ]
    referenced = {segment for location in locations for segment in location.split("/")}
    root = table.folder()
    return [
        f"{root}/{name}"
        for name in storage.entries(table.spark, root)
        if name not in referenced
    ]


def _find_existing_partitions(
    table: Table, column: str, values: set[str | None]
) -> list[str | None]:
    if len(values) > _MAX_INDIVIDUAL_LOOKUPS:
        return [value for value in partition_values(table) if value in values]
    show_sql = f"SHOW PARTITIONS {table.sql_name}"
    return [
        value
        for value in values
        if table.spark.sql(f"{show_sql} {_partition_spec(column, value)}").collect()
    ]


def _add_partitions(
    table: Table, column: str, locations: Mapping[str | None, str]
) -> None:
    # Use named parameters because Spark 4.1 binds positional ones out of order in this statement.
    values_by_param = {f"folder{index}": value for index, value in enumerate(locations)}
    clauses = [
        f"{_partition_spec(column, value)} LOCATION :{param}"
        for param, value in values_by_param.items()
    ]
    if clauses:
        table.spark.sql(
            f"ALTER TABLE {table.sql_name} ADD IF NOT EXISTS {' '.join(clauses)}",
            args={param: locations[value] for param, value in values_by_param.items()},
        )


def _set_partition_locations(
    table: Table, column: str, locations: Mapping[str | None, str]
) -> None:
    def set_location(value: str | None) -> None:
        statement = f"ALTER TABLE {table.sql_name} {_partition_spec(column, value)} SET LOCATION :folder"
        table.spark.sql(statement, args={"folder": locations[value]})

    run_concurrently(table.spark, [partial(set_location, value) for value in locations])


def _drop(table: Table, column: str, values: Iterable[str | None]) -> None:
    if clauses := ", ".join(_partition_spec(column, value) for value in values):
        table.spark.sql(f"ALTER TABLE {table.sql_name} DROP IF EXISTS {clauses}")


def _parse_partition_value(name: str) -> str | None:
    value = name.partition("=")[2]
    return None if value in _NULL_PARTITION_NAMES else storage.uri_to_path(value)


def _partition_spec(column: str, value: str | None) -> str:
    return (
        f"PARTITION ({quote_name(column)} = {'null' if value is None else repr(value)})"
    )
