"""Models trained and scored on a directory of raw tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloft.models import conversion, forecast_correction, names, returning, segments
from tallyloft.sources.datasets import (
    channels,
    read_payments,
    read_table,
    read_session_tables,
    times,
)
from tallyloft.sources.forecasts import flatten_responses


def session_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict conversion probability for sessions from ``cutoff`` on, training on earlier ones."""
    return conversion.score_later_sessions(
        *read_session_tables(spark, data_dir), cutoff
    )


def user_return_model(
    spark: SparkSession, data_dir: str, month: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict the probability that each user seen before ``month`` is active in that month."""
    return returning.predict_returns(
        channels(spark, data_dir), times(spark, data_dir), month
    )


def name_gender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a gender label for every name, to impute missing labels in the lookup table."""
    return names.predict_name_genders(read_table(spark, data_dir, "name_gender"))


def forecast_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear correction from early to final forecasts for each lead time in days."""
    responses = read_table(spark, data_dir, "forecast_responses")
    return forecast_correction.fit_corrections(flatten_responses(responses))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by session count, channel count and revenue."""
    user_metrics = segments.compute_user_metrics(
        channels(spark, data_dir), read_payments(spark, data_dir)
    )
    return segments.segment_users(user_metrics)
