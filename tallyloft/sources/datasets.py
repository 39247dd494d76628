"""Readers for the raw business tables, each a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ANSWER_COLUMNS = "id BIGINT, created_at TIMESTAMP_NTZ, score INT"

COLUMNS = {
    "user_session_channel": "userid BIGINT, sessionid STRING, channel STRING",
    "session_timestamp": "sessionid STRING, ts TIMESTAMP_NTZ",
    "session_transaction": "sessionid STRING, amount BIGINT, refunded BOOLEAN",
    "session_arrivals": (
        "delivery_id BIGINT, arrived_at TIMESTAMP_NTZ, sessionid STRING, ts TIMESTAMP_NTZ"
    ),
    "channel_catalog": "channel STRING, description STRING",
    "nps": _ANSWER_COLUMNS,
    "nps_replica": _ANSWER_COLUMNS,
    "nps_staged_files": "file_id BIGINT, object_key STRING, staged_at TIMESTAMP_NTZ, body STRING",
    "name_gender": "name STRING, gender STRING",
    "name_gender_files": (
        "file_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "forecast_responses": (
        "response_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, "
        "body STRING"
    ),
    "weather_forecast": (
        "location_id BIGINT, forecast_date DATE, day_temp DOUBLE, min_temp DOUBLE, "
        "max_temp DOUBLE, created_date TIMESTAMP_NTZ"
    ),
}
SESSION_TABLES = ("user_session_channel", "session_timestamp", "session_transaction")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table. Known tables use an explicit schema to avoid a schema inference job."""
    reader = spark.read.schema(COLUMNS[name]) if name in COLUMNS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user and marketing channel of each session."""
    return read_table(spark, data_dir, "user_session_channel")


def times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the start timestamp of each session."""
    return read_table(spark, data_dir, "session_timestamp")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session payment transactions."""
    return read_table(spark, data_dir, "session_transaction")


def read_session_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the session channel, timestamp and payment tables."""
    return (
        channels(spark, data_dir),
        times(spark, data_dir),
        read_payments(spark, data_dir),
    )
