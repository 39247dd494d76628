"""Weather forecast revisions by lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.operators.joins import lookup_join


def superseded_forecasts(daily_forecasts: DataFrame) -> DataFrame:
    """Return ``days_ahead``, ``day_temp`` and ``final_temp`` for each superseded forecast.

    ``daily_forecasts`` holds flattened responses. The final forecast for a location and date is the
    last one fetched, with ties broken by highest temperature. It is joined back rather than computed
    with a window, so a heavily polled location (a skewed key) can be split across tasks.
    """
    keyed_forecasts = daily_forecasts.withColumn(
        "subject", F.struct("location_id", "forecast_date")
    )
    final_forecasts = keyed_forecasts.groupBy("subject").agg(
        F.max(F.struct("created_date", "day_temp")).alias("final")
    )
    return (
        lookup_join(keyed_forecasts, final_forecasts, "subject")
        .filter(~F.col("created_date").eqNullSafe(F.col("final.created_date")))
        .select("days_ahead", "day_temp", F.col("final.day_temp").alias("final_temp"))
    )


def revision_by_lead(daily_forecasts: DataFrame) -> DataFrame:
    """Return the revision count and the mean and maximum absolute revision per ``days_ahead``."""
    abs_revision = F.abs(F.col("final_temp") - F.col("day_temp"))
    return (
        superseded_forecasts(daily_forecasts)
        .groupBy("days_ahead")
        .agg(
            F.count("*").alias("revisions"),
            F.avg(abs_revision).alias("mean_abs_revision"),
            F.max(abs_revision).alias("max_abs_revision"),
        )
    )
