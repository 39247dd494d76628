"""Streaming aggregations that stay exact with arbitrarily late data.

Distinct counts are maintained as sums: only the first occurrence of a value increments the count.
Each job creates its table if missing and returns a flow to run with ``catch_up`` or ``follow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics import nps
from tallyloft.analytics.attribution import VISIT_ORDER_COLUMNS
from tallyloft.analytics.sessions import join_sessions, session_months, session_spans
from tallyloft.functions.dates import day_of, hour_start, month_label
from tallyloft.functions.numbers import is_false
from tallyloft.functions.ordering import nulls_last_struct
from tallyloft.operators.conform import columns_to_ddl
from tallyloft.operators.rows import filter_not_null, distinct_anti_join
from tallyloft.storage import materialize
from tallyloft.streaming.flows import AppendFlow, Flow, MergeFlow
from tallyloft.streaming.sightings import deduplicate_stream
from tallyloft.warehouse.tables import Table


def daily_nps(answers: DataFrame, target: Table) -> Flow:
    """Incrementally compute the daily net promoter score from a stream of survey answers."""
    target.create_if_missing(
        "ymd DATE, total BIGINT, promoter BIGINT, detractor BIGINT, nps INT"
    )
    conditions = {
        "total": F.lit(True),
        "promoter": nps.is_promoter(),
        "detractor": nps.is_detractor(),
    }
    metrics = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    answer_metrics = filter_not_null(answers, "created_at").select(
        day_of("created_at").alias("ymd"), "id", F.explode(metrics).alias("count")
    )
    # An answer with a null ID is not counted, but its date still gets a row.
    indicators = {
        name: F.isnotnull("id") & (F.col("count") == name) for name in conditions
    }
    changes = deduplicate_stream(answer_metrics).select(
        "ymd",
        *(indicator.cast("long").alias(name) for name, indicator in indicators.items()),
    )

    def merge(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        return nps.with_nps(add_up(existing_rows.drop("nps"), new_rows, ["ymd"]))

    return MergeFlow(changes, target, merge)


def hourly_sessions(times: DataFrame, target: Table) -> Flow:
    """Incrementally count distinct sessions per hour from a stream that contains duplicates."""
    target.create_if_missing("hour_start TIMESTAMP_NTZ, session_count BIGINT")
    sessions = deduplicate_stream(
        filter_not_null(times, "sessionid", "ts").select("sessionid", "ts")
    )
    changes = sessions.select(
        hour_start("ts").alias("hour_start"), F.lit(1).alias("session_count")
    )
    return MergeFlow(changes, target, partial(add_up, key=["hour_start"]))


def monthly_active_users(channels: DataFrame, times: DataFrame, target: Table) -> Flow:
    """Incrementally count monthly active users from streaming ``times`` and static ``channels``.

    Each month's users are appended to ``<target>_members`` and counted from there. The lookup runs
    once per update rather than once per micro-batch, on deduplicated rows.
    """
    target.create_if_missing("month STRING, active_users BIGINT")
    members_table = target.companion("members")

    def find_new_members(new_rows: DataFrame, first_batch_id: int) -> DataFrame:
        active_users = join_sessions(
            filter_not_null(channels, "userid"), session_months(new_rows)
        )
        return distinct_anti_join(
            active_users.select("month", "userid"), members_table.read()
        )

    def refresh_counts() -> None:
        monthly_counts = (
            members_table.read()
            .groupBy("month")
            .agg(F.count("*").alias("active_users"))
        )
        target.replace(monthly_counts.withColumn("month", month_label("month")))

    sessions = filter_not_null(times, "sessionid", "ts")
    return AppendFlow(
        sessions,
        members_table,
        "month DATE, userid BIGINT",
        find_new_members,
        then=refresh_counts,
    )


def channel_revenue(
    channels: DataFrame, times: DataFrame, payments: DataFrame, target: Table
) -> Flow:
    """Incrementally aggregate revenue by month and channel from a stream of ``payments``.

    The two static tables are joined and pre-aggregated once, when the flow is built.
    """
    session_channels = (
        join_sessions(channels, session_months(times))
        .groupBy("sessionid", "month", "channel")
        .agg(F.sum("copies").alias("copies"))
    )
    revenue = F.col("amount") * F.col("copies")
    changes = join_sessions(
        payments, materialize(session_channels, "session-channels")
    ).select(
        month_label("month").alias("year_month"),
        "channel",
        F.col("copies").alias("transactions"),
        revenue.alias("gross_revenue"),
        F.when(is_false("refunded"), revenue).alias("net_revenue"),
    )
    target.create_if_missing(columns_to_ddl(changes.schema))
    return MergeFlow(changes, target, partial(add_up, key=["year_month", "channel"]))


def first_last_channel(channels: DataFrame, times: DataFrame, target: Table) -> Flow:
    """Track each user's first and last visit from a stream of ``channels``.

    The table has ``first_ts``, ``first_sessionid`` and ``first_channel``, plus the corresponding
    ``last_*`` columns. The session ID is stored as a tiebreaker for rows that arrive later.
    ``times`` is static and is pre-aggregated once, when the flow is built.
    """
    spans = materialize(session_spans(filter_not_null(times, "ts")), "session-spans")
    first_cols, last_cols = (
        [f"{prefix}_{name}" for name in VISIT_ORDER_COLUMNS]
        for prefix in ("first", "last")
    )
    changes = (
        join_sessions(filter_not_null(channels, "userid"), spans)
        .select(
            "userid",
            "first_ts",
            "sessionid",
            "channel",
            "last_ts",
            "sessionid",
            "channel",
        )
        .toDF("userid", *first_cols, *last_cols)
    )

    def merge(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        return (
            existing_rows.unionByName(new_rows.select(existing_rows.columns))
            .groupBy("userid")
            .agg(
                F.min(nulls_last_struct(*first_cols)).alias("first"),
                F.max(nulls_last_struct(*last_cols)).alias("last"),
            )
            .select("userid", "first.*", "last.*")
        )

    target.create_if_missing(columns_to_ddl(changes.schema))
    return MergeFlow(changes, target, merge, repeatable=True)


def add_up(totals: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``totals`` by summing every non-key column per ``key``."""
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in key]
    return totals.unionByName(changes.select(totals.columns)).groupBy(*key).agg(*sums)
