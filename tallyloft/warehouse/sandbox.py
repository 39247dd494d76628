"""Sandbox copies of raw tables, for testing loads without modifying the originals."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyloft.operators.conform import columns_to_ddl
from tallyloft.sources.datasets import read_table
from tallyloft.warehouse.tables import Schema, Table


def sandbox_copy(
    spark: SparkSession, data_dir: str, name: str, partitioned_by: str | None = None
) -> Table:
    """Copy the raw table ``name`` into a new scratch schema and return the copy."""
    table = Schema.scratch(spark).table(name)
    df = read_table(spark, data_dir, name)
    table.create(columns_to_ddl(df.schema), partitioned_by)
    table.replace(df)
    return table
