"""Run caller-supplied SQL with bound parameters."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloft.warehouse.tables import Table


@contextmanager
def temporary_name(df: DataFrame) -> Iterator[str]:
    """Register ``df`` as a session-scoped temp view, yield its name, and drop it on exit."""
    view_name = f"temporary_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        yield view_name
    finally:
        df.sparkSession.catalog.dropTempView(view_name)


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run a Spark SQL query with its ``:name`` parameter markers bound to ``parameters``.

    Spark binds each value as a literal, so quotes or comment markers cannot cause SQL injection.
    A table or DataFrame is bound by name, for use as ``IDENTIFIER(:name)``. Raises if a marker
    has no matching parameter.
    """
    with ExitStack() as stack:

        def to_sql_arg(value: object) -> object:
            if isinstance(value, DataFrame):
                return stack.enter_context(temporary_name(value))
            return value.sql_name if isinstance(value, Table) else value

        return spark.sql(
            query, args={name: to_sql_arg(value) for name, value in parameters.items()}
        )
