"""Session traffic by time period and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.sessions import join_sessions, session_months
from tallyloft.functions.dates import day_of, month_label, month_of, weekday
from tallyloft.functions.ordering import nulls_last
from tallyloft.operators.rows import filter_not_null


def daily_sessions(times: DataFrame) -> DataFrame:
    """Count sessions per date (``ymd``)."""
    return _count_by(filter_not_null(times, "ts"), ymd=day_of("ts"))


def monthly_volume_band(
    times: DataFrame, low: int = 10_000, high: int = 15_000
) -> DataFrame:
    """Label each month's session count as below ``low``, at least ``high`` or in between."""
    session_count = F.col("session_count")
    band = (
        F.when(session_count >= high, f">= {high:,}")
        .when(session_count < low, f"< {low:,}")
        .otherwise(f"{low} and {high}")
    )
    return _count_by(times, month=month_of("ts")).select(
        month_label("month").alias("month"), session_count, band.alias("band")
    )


def peak_hour(times: DataFrame) -> DataFrame:
    """Return the hour of the day with the most sessions. Ties go to the earliest."""
    return _peak_period(times, hour=F.hour("ts"))


def peak_weekday_hour(times: DataFrame) -> DataFrame:
    """Return the weekday (Sunday is 0) and hour with the most sessions. Ties go to the earliest."""
    return _peak_period(times, dow=weekday("ts"), hour=F.hour("ts"))


def filter_sessions_by_channel(
    channels: DataFrame, channel_names: Sequence[str]
) -> DataFrame:
    """Keep sessions with a non-null user and a channel exactly matching one of ``channel_names``."""
    return filter_not_null(channels, "userid").filter(
        F.col("channel").isin(list(channel_names))
    )


def month_channel_grid(
    channels: DataFrame, times: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count distinct sessions for every month and every channel in ``catalog``, filling gaps with 0.

    The grid is built by exploding an array of months per channel. The array's size is bounded by
    the number of calendar months.
    """
    catalog_channels = filter_not_null(catalog, "channel").select("channel").distinct()
    valid_times = filter_not_null(times, "ts")
    months = (
        valid_times.select(month_of("ts").alias("month"))
        .distinct()
        .agg(F.collect_list("month"))
    )
    grid = catalog_channels.select("channel", months.scalar().alias("months")).select(
        "channel", F.explode("months").alias("month")
    )
    monthly_counts = (
        join_sessions(
            channels.select("sessionid", "channel").distinct(),
            session_months(valid_times),
        )
        .groupBy("month", "channel")
        .agg(F.count("*").alias("sessions"))
    )
    return grid.join(monthly_counts, ["month", "channel"], "left").select(
        month_label("month").alias("month"),
        "channel",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
    )


def _count_by(times: DataFrame, **periods: Column) -> DataFrame:
    group_cols = [period.alias(name) for name, period in periods.items()]
    return times.groupBy(*group_cols).agg(F.count("*").alias("session_count"))


def _peak_period(times: DataFrame, **periods: Column) -> DataFrame:
    counts = _count_by(times, **periods)
    return counts.orderBy(F.desc("session_count"), *nulls_last(*periods)).limit(1)
