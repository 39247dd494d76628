"""Data quality reports over a directory of raw tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.plans.name_lists import find_invalid_lines
from tallyloft.quality import checks, consistency
from tallyloft.sources.datasets import (
    SESSION_TABLES,
    channels,
    read_table,
    read_session_tables,
)
from tallyloft.sources.forecasts import parse_responses

WAREHOUSE_TABLES = (*SESSION_TABLES, "channel_catalog", "nps_replica", "name_gender")
PRIMARY_KEYS = {
    "user_session_channel": ["sessionid"],
    "session_timestamp": ["sessionid"],
    "channel_catalog": ["channel"],
    "nps_replica": ["id"],
}
TIME_COLUMNS = {
    "session_timestamp": "ts",
    "nps": "created_at",
    "nps_replica": "created_at",
    "weather_forecast": "created_date",
}
TEXT_LIMITS = {
    "user_session_channel": {"channel": 32},
    "channel_catalog": {"channel": 32, "description": 64},
    "name_gender": {"name": 32, "gender": 8},
}


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each warehouse table."""
    return checks.union_table_reports(
        (name, checks.count_duplicate_rows(read_table(spark, data_dir, name)))
        for name in WAREHOUSE_TABLES
    )


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent value of each table's unenforced primary key."""
    return checks.union_table_reports(
        (name, checks.key_uniqueness(read_table(spark, data_dir, name), key_columns))
        for name, key_columns in PRIMARY_KEYS.items()
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest and earliest timestamp in each loaded table."""
    return checks.union_table_reports(
        (name, checks.freshness(read_table(spark, data_dir, name), column))
        for name, column in TIME_COLUMNS.items()
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that exceed their column's declared maximum length."""
    return checks.union_table_reports(
        (name, checks.text_lengths(read_table(spark, data_dir, name), limits))
        for name, limits in TEXT_LIMITS.items()
    )


def column_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, non-null and distinct counts for every column of the session tables."""
    return checks.union_table_reports(
        (name, checks.column_counts(read_table(spark, data_dir, name)))
        for name in SESSION_TABLES
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NPS responses per run date to find dates on which a daily job would have no input."""
    return checks.daily_presence(read_table(spark, data_dir, "nps"), "created_at")


def check_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in the warehouse replica that are empty, loaded twice or partially loaded."""
    return checks.daily_volume(read_table(spark, data_dir, "nps_replica"), "created_at")


def check_channel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels in use that are missing from the catalog, and so from catalog-based reports."""
    catalog_df = read_table(spark, data_dir, "channel_catalog")
    return consistency.uncatalogued_channels(channels(spark, data_dir), catalog_df)


def channel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten arbitrary distinct channels as a preview of the column."""
    return checks.preview_values(channels(spark, data_dir), "channel")


def check_session_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that the revenue joins drop or duplicate due to inconsistent tables."""
    return consistency.check_session_integrity(*read_session_tables(spark, data_dir))


def check_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse replica of the NPS responses with its source for each day."""
    source_df, replica_df = (
        read_table(spark, data_dir, name) for name in ("nps", "nps_replica")
    )
    return consistency.replica_drift(source_df, replica_df, "created_at")


def check_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invalid line in the downloaded name lists, with its location and reason."""
    return find_invalid_lines(read_table(spark, data_dir, "name_gender_files"))


def check_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status and forecast count of each weather API response."""
    parsed_df = parse_responses(read_table(spark, data_dir, "forecast_responses"))
    forecast_days = F.coalesce(F.array_size("days"), F.lit(0)).alias("forecast_days")
    return parsed_df.select(
        "response_id", "location_id", "verdict", forecast_days
    ).distinct()
