"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.sessions import (
    explode_active_days,
    join_sessions,
    session_counts,
    user_activity_bitmaps,
)
from tallyloft.functions.dates import month_label
from tallyloft.operators.quantiles import weighted_quantiles
from tallyloft.operators.rows import filter_not_null

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
USER_SKETCH_BITS = 14


def daily_user_sketches(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog sketch of ``users`` for each ``day`` and ``channel``."""
    bitmaps = user_activity_bitmaps(
        filter_not_null(channels, "channel"), times, "channel"
    )
    return (
        explode_active_days(bitmaps)
        .groupBy("day", "channel")
        .agg(F.hll_sketch_agg("userid", USER_SKETCH_BITS).alias("users"))
    )


def monthly_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate active users per month and channel. A null channel marks the all-channel total."""
    return (
        sketches.select(month_label("day").alias("month"), "channel", "users")
        .groupingSets([["month", "channel"], ["month"]], "month", "channel")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
    )


def heavy_hitter_users(channels: DataFrame, share: float = 0.02) -> DataFrame:
    """Find users with at least ``share`` of a channel's rows, excluding any below ``share / 2``.

    A single pass builds a frequent-items sketch per channel, with an error below ``share / 10``.
    The cutoff is ``0.75 * share``, which leaves a margin for error on both sides.
    """
    top_k = math.ceil(2 / share)
    top_users = F.call_function(
        "approx_top_k", "userid", F.lit(top_k), F.lit(20 * top_k)
    )
    return (
        filter_not_null(channels, "userid", "channel")
        .groupBy("channel")
        .agg(top_users.alias("frequent"), F.count("*").alias("channel_rows"))
        .select(
            "channel",
            F.inline("frequent").alias("userid", "row_estimate"),
            "channel_rows",
        )
        .filter(F.col("row_estimate") >= 0.75 * share * F.col("channel_rows"))
    )


def amount_quantiles(channels: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the count and approximate median, p90 and p99 of positive payments per channel."""
    positive_payments = payments.filter(F.col("amount") > 0)
    return weighted_quantiles(
        join_sessions(positive_payments, session_counts(channels, "channel")),
        "channel",
        "amount",
        F.col("copies"),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    ).withColumnRenamed("total_weight", "payments")
