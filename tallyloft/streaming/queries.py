"""Streaming jobs run by replaying a directory of raw tables. Each takes ``(spark, data_dir)``.

Each job runs in its own scratch schema and returns its target table once the replay completes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloft.plans.forecasts import read_forecasts
from tallyloft.sources.datasets import (
    COLUMNS,
    channels,
    read_payments,
    read_table,
    times,
)
from tallyloft.streaming import loads, summaries
from tallyloft.streaming.cutoff import hourly_sessions_with_cutoff
from tallyloft.streaming.feeds import stream_in_arrival_order, replay
from tallyloft.warehouse.sandbox import sandbox_copy
from tallyloft.warehouse.tables import Schema


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of NPS answers into the replica table, keeping the latest record per ID."""
    target = sandbox_copy(spark, data_dir, "nps_replica")
    job = partial(
        loads.upsert_latest, target=target, primary_key=["id"], order_key=["created_at"]
    )
    replay(job, rows=read_table(spark, data_dir, "nps"))
    return target.read()


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts from a stream of JSON responses."""
    target = sandbox_copy(
        spark, data_dir, "weather_forecast", partitioned_by="forecast_date"
    )
    job = partial(loads.upsert_forecasts, target=target)
    replay(job, responses=read_table(spark, data_dir, "forecast_responses"))
    return read_forecasts(target)


def stream_staged_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged CSV file of NPS answers exactly once as it arrives."""
    target = Schema.scratch(spark).table("staged_answers")
    job = partial(loads.append_staged_files, target=target, columns=COLUMNS["nps"])
    replay(job, files=read_table(spark, data_dir, "nps_staged_files"))
    return target.read().drop("batch")


def stream_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of session channels with a stream of session timestamps."""
    target = Schema.scratch(spark).table("visits")
    job = partial(loads.match_sessions, target=target)
    replay(job, channels=channels(spark, data_dir), times=times(spark, data_dir))
    return target.read().drop("batch")


def stream_daily_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily net promoter score from a stream of survey answers."""
    target = Schema.scratch(spark).table("daily_nps")
    replay(
        partial(summaries.daily_nps, target=target),
        answers=read_table(spark, data_dir, "nps"),
    )
    return target.read()


def stream_hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per hour from a stream that contains duplicates."""
    target = Schema.scratch(spark).table("hourly_sessions")
    replay(
        partial(summaries.hourly_sessions, target=target), times=times(spark, data_dir)
    )
    return target.read()


def stream_arrivals_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly sessions from the clock-skewed collector feed, allowing 24 hours of lateness."""
    return replay_hourly_counts(read_table(spark, data_dir, "session_arrivals"))


def replay_hourly_counts(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Replay ``events`` in ``arrived_at`` order and return the hourly session counts."""
    target = Schema.scratch(events.sparkSession).table("hourly_sessions")
    stream = stream_in_arrival_order(events, "arrived_at")
    hourly_sessions_with_cutoff(stream, target, lateness_hours).catch_up()
    return target.read()


def stream_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count monthly active users from a stream of session timestamps."""
    target = Schema.scratch(spark).table("monthly_active_users")
    job = partial(
        summaries.monthly_active_users, channels(spark, data_dir), target=target
    )
    replay(job, times=times(spark, data_dir))
    return target.read()


def stream_first_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's first and last channel from a stream of out-of-order sessions."""
    target = Schema.scratch(spark).table("first_last_visits")
    job = partial(
        summaries.first_last_channel, times=times(spark, data_dir), target=target
    )
    replay(job, channels=channels(spark, data_dir))
    return target.read().drop("first_sessionid", "last_sessionid")


def stream_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross and net revenue by month and channel from a stream of payments."""
    target = Schema.scratch(spark).table("channel_revenue")
    static_tables = channels(spark, data_dir), times(spark, data_dir)
    job = partial(summaries.channel_revenue, *static_tables, target=target)
    replay(job, payments=read_payments(spark, data_dir))
    return target.read()
