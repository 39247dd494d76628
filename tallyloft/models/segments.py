"""User segmentation by activity and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.revenue import revenue_per_user
from tallyloft.operators.kmeans import with_clusters
from tallyloft.operators.rows import filter_not_null
from tallyloft.storage import materialize


def compute_user_metrics(channels: DataFrame, payments: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` and ``channels`` per user; sum positive amounts as ``revenue``."""
    return (
        filter_not_null(channels, "userid")
        .groupBy("userid")
        .agg(
            F.count_distinct("sessionid").alias("sessions"),
            F.count_distinct("channel").alias("channels"),
        )
        .join(
            revenue_per_user(channels, payments.filter(F.col("amount") > 0)),
            "userid",
            "left",
        )
        .fillna(0, ["revenue"])
    )


def segment_users(user_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` to the :func:`compute_user_metrics` output, numbered by ascending revenue.

    The metrics are log-transformed before clustering so that a few very large accounts do not
    dominate the segments.
    """
    user_metrics = materialize(user_metrics, "user-measures")
    features = [F.log1p(metric) for metric in ("revenue", "sessions", "channels")]
    return with_clusters(user_metrics, features, num_segments, "segment")
