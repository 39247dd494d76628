"""End-to-end jobs over a directory of raw tables. Each takes ``(spark, data_dir)``.

Each job runs in its own scratch schema and returns the resulting table as readers would see it.
The CLI runs the same jobs against a persistent schema.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.analytics import revenue, traffic
from tallyloft.errors import CheckFailedError
from tallyloft.functions.dates import day_of
from tallyloft.operators.conform import filter_within_length_limits
from tallyloft.plans import daily, forecasts, name_lists, summaries, transforms
from tallyloft.plans.replication import Replication
from tallyloft.session import get_shuffle_partitions
from tallyloft.sources.csv_bodies import Header
from tallyloft.sources.datasets import (
    COLUMNS,
    SESSION_TABLES,
    channels,
    read_table,
    read_session_tables,
    times,
)
from tallyloft.warehouse.partitions import null_safe_isin
from tallyloft.warehouse.sandbox import sandbox_copy
from tallyloft.warehouse.tables import BucketSpec, Schema

log = logging.getLogger(__name__)

RUN_DATE = date(2024, 1, 15)


def monthly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the session tables to a scratch schema and report revenue by month and channel."""
    raw_tables = {name: read_table(spark, data_dir, name) for name in SESSION_TABLES}
    return revenue.monthly_channel_revenue(
        *summaries.copy_tables(raw_tables, Schema.scratch(spark))
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly active users summary and return it with the latest month first."""
    target = Schema.scratch(spark).table("monthly_active_user_summary")
    summaries.publish_monthly_active_users(
        channels(spark, data_dir), times(spark, data_dir), target
    )
    return target.read().orderBy(F.desc_nulls_last("month"))


def job_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's first-touch and last-touch channel."""
    target = Schema.scratch(spark).table("channel_summary")
    summaries.publish_channel_summary(
        channels(spark, data_dir), times(spark, data_dir), target
    )
    return target.read()


def session_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the session fact table, with one cleaned and validated row per session."""
    target = Schema.scratch(spark).table("session_fact")
    summaries.publish_session_facts(*read_session_tables(spark, data_dir), target)
    return target.read()


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish active users, net revenue and net promoter score by month."""
    target = Schema.scratch(spark).table("monthly_kpi_summary")
    responses = read_table(spark, data_dir, "nps")
    summaries.publish_monthly_kpis(
        *read_session_tables(spark, data_dir), responses, target
    )
    return target.read()


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily session counts, then attempt an empty publish, which must be rejected."""
    target = Schema.scratch(spark).table("daily_session_summary")
    sessions = traffic.daily_sessions(times(spark, data_dir))
    summaries.publish_summary(sessions, target)
    try:
        summaries.publish_summary(sessions.filter(F.lit(False)), target)
    except CheckFailedError as exc:
        log.info("%s", exc)
    return target.read()


def job_nps_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the net promoter score for ``run_date``."""
    target = Schema.scratch(spark).table("nps_summary")
    summaries.publish_nps_summary(read_table(spark, data_dir, "nps"), target, run_date)
    return target.read()


def refresh_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 8),
    last: date = date(2024, 1, 21),
) -> DataFrame:
    """Build the daily NPS history from the replica, then recompute a date range from the source."""
    target = Schema.scratch(spark).table("nps_history")
    summaries.store_nps_history(read_table(spark, data_dir, "nps_replica"), target)
    summaries.refresh_nps_history(
        read_table(spark, data_dir, "nps"), target, first, last
    )
    return target.read().select("ymd", "total", "promoter", "detractor", "nps")


def job_csv_refresh(
    spark: SparkSession, data_dir: str, header: Header = "always"
) -> DataFrame:
    """Refresh the name table from downloaded CSV files, assuming a header row by default."""
    target = Schema.scratch(spark).table("name_gender")
    target.create(name_lists.NAME_COLUMNS)
    target.replace(
        filter_within_length_limits(
            read_table(spark, data_dir, "name_gender"), target.columns()
        )
    )
    name_lists.refresh_names(
        read_table(spark, data_dir, "name_gender_files"), target, header
    )
    return target.read()


def job_csv_refresh_detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the name table from downloaded CSV files, auto-detecting header rows."""
    return job_csv_refresh(spark, data_dir, header="detect")


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the name table with a custom transform that trims spaces."""
    target = Schema.scratch(spark).table("name_gender")
    names = read_table(spark, data_dir, "name_gender")
    transforms.refresh_with_transform(names, transforms.trim_names, target)
    return target.read()


def job_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the forecast table with each location's latest valid response."""
    target = sandbox_copy(spark, data_dir, "weather_forecast")
    forecasts.refresh_forecasts(
        read_table(spark, data_dir, "forecast_responses"), target
    )
    return target.read()


def job_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid responses into the forecast table."""
    target = sandbox_copy(
        spark, data_dir, "weather_forecast", partitioned_by="forecast_date"
    )
    forecasts.upsert_forecasts(
        read_table(spark, data_dir, "forecast_responses"), target
    )
    return forecasts.read_forecasts(target)


def job_snapshot_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the NPS replica with a full snapshot of the source."""
    replication = _create_answer_replication(spark, data_dir)
    replication.snapshot()
    return replication.target.read()


def job_incremental_replicate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the NPS responses for ``run_date`` into the replica."""
    replication = _create_answer_replication(spark, data_dir)
    replication.days(run_date)
    return replication.target.read()


def job_bucketed_replicate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Bucket the replica by id, then upsert ``run_date`` without shuffling the replica."""
    target = Schema.scratch(spark).table("nps_replica")
    target.create(
        COLUMNS["nps_replica"],
        buckets=BucketSpec(["id"], get_shuffle_partitions(spark)),
    )
    target.upsert(read_table(spark, data_dir, "nps_replica"), ["id"], ["created_at"])
    Replication(read_table(spark, data_dir, "nps"), target).days(run_date)
    return target.read()


def job_replicate_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Backfill a range of missed daily runs, stopping after the first load and then resuming."""
    replication = _create_answer_replication(spark, data_dir)
    replication.backfill(first, last, max_loads=1)
    replication.backfill(first, last)
    return replication.target.read()


def job_replica_repair(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Partition the replica by day and reload out-of-sync partitions before ``run_date``."""
    target = Schema.scratch(spark).table("nps_replica")
    target.create(f"{COLUMNS['nps_replica']}, day DATE", partitioned_by="day")
    replica = read_table(spark, data_dir, "nps_replica")
    target.replace(replica.withColumn("day", day_of("created_at")))
    reloaded_dates = Replication(read_table(spark, data_dir, "nps"), target).repair(
        run_date
    )
    is_reloaded = F.coalesce(null_safe_isin(F.col("day"), reloaded_dates), F.lit(False))
    return target.read().withColumn("reloaded", is_reloaded).drop("day")


def job_nps_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replicate the NPS responses for ``run_date``, then publish its score from the replica."""
    replication = _create_answer_replication(spark, data_dir)
    summary = replication.target.schema.table("nps_summary")
    daily.run_nps_day(replication, summary, run_date, retry_pause=0)
    return summary.read()


def _create_answer_replication(spark: SparkSession, data_dir: str) -> Replication:
    target = sandbox_copy(spark, data_dir, "nps_replica")
    return Replication(read_table(spark, data_dir, "nps"), target)
