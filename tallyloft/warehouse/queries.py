"""Table operations applied to a folder of raw tables. Each takes ``(spark, data_dir)``.

Each runs in its own scratch schema and returns the contents of the resulting table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.functions.text import named
from tallyloft.operators.conform import filter_within_length_limits
from tallyloft.operators.rows import filter_not_null, distinct_anti_join
from tallyloft.sources.csv_bodies import csv_body_source
from tallyloft.sources.datasets import channels, read_table
from tallyloft.warehouse.access import create_analyst_view
from tallyloft.warehouse.loader import Mode, bulk_load
from tallyloft.warehouse.sandbox import sandbox_copy
from tallyloft.warehouse.statements import run_sql
from tallyloft.warehouse.tables import Schema

CHANNEL_COLUMNS = "channel VARCHAR(32), description VARCHAR(64) DEFAULT 'test'"

ROWS_PER_HOUR = """
    SELECT :run_date AS ymd, hour(created_at) AS hour, :label AS label, count(*) AS row_count
    FROM IDENTIFIER(:table)
    WHERE CAST(created_at AS DATE) = :run_date
    GROUP BY hour(created_at)
"""


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged CSV files to the NPS replica table."""
    return _load_staged_answers(spark, data_dir, "append")


def bulk_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the NPS replica table with the staged CSV files, keeping duplicates."""
    return _load_staged_answers(spark, data_dir, "replace")


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged CSV files into the NPS replica table, keeping the latest record per id."""
    return _load_staged_answers(spark, data_dir, "upsert")


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the channel table and add any session channels missing from the channel catalog.

    The added channels have no description, so they take the column's default value.
    """
    table = Schema.scratch(spark).table("channel")
    table.create(CHANNEL_COLUMNS)
    table.append(
        filter_within_length_limits(
            read_table(spark, data_dir, "channel_catalog"), table.columns()
        )
    )
    used_channels_df = filter_not_null(channels(spark, data_dir), "channel").select(
        "channel"
    )
    table.append(
        filter_within_length_limits(
            distinct_anti_join(used_channels_df, table.read()), table.columns()
        )
    )
    return table.read()


def pii_safe_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of ``name_gender``, with the name column excluded as PII."""
    return create_analyst_view(
        sandbox_copy(spark, data_dir, "name_gender"), personal_data=["NAME"]
    ).read()


def quoted_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and sessions per channel in a table whose column names need quoting."""
    table = Schema.scratch(spark).table("sessions")
    column_mapping = {
        "channel": "group",
        "userid": "user id",
        "sessionid": "session-id",
    }
    table.publish(channels(spark, data_dir).withColumnsRenamed(column_mapping))
    return (
        table.read()
        .groupBy(named("group").alias("channel"))
        .agg(
            F.count_distinct(named("user id")).alias("users"),
            F.count_distinct(named("session-id")).alias("sessions"),
        )
    )


def parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 1, 15),
    label: str = "today's run; --",
) -> DataFrame:
    """Count NPS answers per hour on ``run_date`` using a parameterized SQL query."""
    parameters = {
        "table": read_table(spark, data_dir, "nps"),
        "run_date": run_date,
        "label": label,
    }
    return run_sql(spark, ROWS_PER_HOUR, parameters)


def _load_staged_answers(spark: SparkSession, data_dir: str, mode: Mode) -> DataFrame:
    target = sandbox_copy(spark, data_dir, "nps_replica")
    source = csv_body_source(read_table(spark, data_dir, "nps_staged_files"))
    bulk_load(source, target, mode, primary_key=["id"], order_key=["created_at"])
    return target.read()
