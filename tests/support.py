"""Test helpers for building small tables and comparing results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloft.sources.datasets import COLUMNS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

CHANNEL_SCHEMA = COLUMNS["user_session_channel"]
SESSION_TIME_SCHEMA = COLUMNS["session_timestamp"]
PAYMENT_SCHEMA = COLUMNS["session_transaction"]
ANSWER_SCHEMA = COLUMNS["nps"]
RESPONSE_SCHEMA = COLUMNS["forecast_responses"]


def arrow_table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, columns, rows):
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(arrow_table(to_arrow_schema(schema), rows), schema)


def write_tables(folder, tables):
    """Write all raw tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name, columns in COLUMNS.items():
        fields = [column.split() for column in columns.split(",")]
        schema = pa.schema(
            [(field, ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb(data_dir, sql):
    """Run ``sql`` in DuckDB over the raw tables, and return the cursor."""
    # Limit spill so a naive join on a hot key shared by several tables fails before filling the disk.
    connection = duckdb.connect(
        config={"memory_limit": "4GB", "max_temp_directory_size": "100MB"}
    )
    for name in COLUMNS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def collect_tuples(rows):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def assert_rows(actual_df, expected):
    """Assert that the DataFrame's rows match ``expected`` in any order, with float tolerance."""
    actual = collect_tuples(actual_df)
    expected = list(expected)
    if "double" not in dict(actual_df.dtypes).values():
        assert Counter(actual) == Counter(expected)
        return

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def assert_matches_sql(actual_df, data_dir, sql):
    cursor = run_duckdb(data_dir, sql)
    assert actual_df.columns == [column[0] for column in cursor.description]
    assert_rows(actual_df, cursor.fetchall())


def final_plan(rows):
    """Execute the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
