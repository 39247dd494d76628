"""Rebuild and publish summary tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyloft.analytics import attribution, engagement, nps, revenue, sessions
from tallyloft.functions.dates import date_range, in_date_range
from tallyloft.quality.gates import QualityCheck, not_empty, require_unique_key
from tallyloft.session import get_shuffle_partitions, run_concurrently
from tallyloft.warehouse.partitions import replace_partitions
from tallyloft.warehouse.tables import Schema, Table

log = logging.getLogger(__name__)


def publish_summary(df: DataFrame, target: Table, *checks: QualityCheck) -> None:
    """Publish a query result. If it is empty, raise and keep the previously published version."""
    target.publish(df, [not_empty, *checks])


def copy_tables(tables: Mapping[str, DataFrame], schema: Schema) -> list[DataFrame]:
    """Copy ``tables`` into ``schema``, overwriting existing copies, and read them back.

    The copies run concurrently so that a small table does not leave the cluster idle.
    """
    copy_jobs = [partial(schema.table(name).publish, df) for name, df in tables.items()]
    run_concurrently(schema.spark, copy_jobs)
    return [schema.table(name).read() for name in tables]


def publish_channel_summary(
    channels: DataFrame, times: DataFrame, target: Table
) -> None:
    """Publish each user's first- and last-touch channel, including sessions with no timestamp."""
    publish_summary(
        attribution.first_last_channel(channels, times, keep_untimed=True), target
    )


def publish_monthly_active_users(
    channels: DataFrame, times: DataFrame, target: Table
) -> None:
    """Rebuild the summary of distinct active users per month."""
    target.publish(engagement.monthly_active_users(channels, times))


def publish_session_facts(
    channels: DataFrame, times: DataFrame, payments: DataFrame, target: Table
) -> None:
    """Publish one cleaned row per session, after validating that ``sessionid`` is unique."""
    facts = sessions.session_facts(channels, times, payments)
    publish_summary(facts, target, require_unique_key("sessionid"))


def publish_monthly_kpis(
    channels: DataFrame,
    times: DataFrame,
    payments: DataFrame,
    responses: DataFrame,
    target: Table,
) -> None:
    """Publish active users, net revenue and net promoter score by month."""
    publish_summary(revenue.monthly_kpis(channels, times, payments, responses), target)


def publish_nps_summary(responses: DataFrame, target: Table, run_date: date) -> None:
    """Overwrite ``target`` with the NPS for ``run_date``. Raise if that date has no responses."""
    publish_summary(
        nps.daily_nps(responses.filter(in_date_range("created_at", run_date))), target
    )


def store_nps_history(responses: DataFrame, target: Table) -> list[date]:
    """Write one NPS partition per date in ``responses`` and return those dates."""
    # There are few rows, but each gets its own file, so repartition to parallelize the write.
    scores = nps.daily_nps(responses).repartition(get_shuffle_partitions(target.spark))
    written_partitions = replace_partitions(target, scores, "ymd")
    return [date.fromisoformat(day) for day in written_partitions]


def refresh_nps_history(
    responses: DataFrame, target: Table, start_date: date, end_date: date
) -> list[date]:
    """Recompute NPS from ``start_date`` through ``end_date``, leaving other partitions untouched.

    Return the dates in the range that have no responses. These keep their existing score, if any.
    """
    requested = date_range(start_date, end_date)
    refreshed = store_nps_history(
        responses.filter(in_date_range("created_at", start_date, end_date)), target
    )
    missing_dates = sorted(set(requested) - set(refreshed))
    if missing_dates:
        log.warning("%s: no answers on %s", target, ", ".join(map(str, missing_dates)))
    return missing_dates
