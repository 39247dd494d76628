"""Hourly session counts with a lateness cutoff, which bounds state on an unbounded stream."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.dates import EPOCH, hour_start, midnight, utc_instant
from tallyloft.operators.rows import filter_not_null
from tallyloft.streaming.flows import Flow, MergeFlow
from tallyloft.streaming.sightings import deduplicate_stream
from tallyloft.streaming.summaries import add_up
from tallyloft.warehouse.partitions import replace_partitions
from tallyloft.warehouse.tables import Table

HOUR_COLUMNS = (
    "hour_start TIMESTAMP_NTZ, session_count BIGINT, late_rows BIGINT, closed BOOLEAN"
)


def hourly_sessions_with_cutoff(
    times: DataFrame,
    target: Table,
    lateness_hours: int,
    max_clock_skew_minutes: int = 10,
) -> Flow:
    """Count distinct sessions per hourly window, closing each window after the allowed lateness.

    A window closes after a micro-batch contains an event time at least ``lateness_hours`` past its
    end, and its ``session_count`` is then final. Late rows are not dropped: they increment the
    window's ``late_rows`` and are written to ``<target>_late``. Timestamps from unset clocks (the
    first hour of 1970 or earlier) are always late.

    A producer's clock can also run fast, and a single future-dated row would close windows that
    have not started. Rows whose ``ts`` is more than ``max_clock_skew_minutes`` after ``arrived_at``,
    or whose ``arrived_at`` is null, are therefore excluded and quarantined in ``<target>_ahead``.

    Spark's watermark is only used to evict the state of closed windows. It silently drops late
    rows, so every input row is also logged and the merge determines which ones were late.
    """
    target.create_if_missing(HOUR_COLUMNS)
    close_delay = F.make_dt_interval(hours=F.lit(lateness_hours + 1))
    max_valid_ts = F.col("arrived_at") + F.make_dt_interval(
        mins=F.lit(max_clock_skew_minutes)
    )
    is_ahead = F.coalesce(F.col("ts") > max_valid_ts, F.lit(True))
    events = filter_not_null(times, "sessionid", "ts").select(
        "sessionid",
        "ts",
        hour_start("ts").alias("hour_start"),
        is_ahead.alias("is_ahead"),
    )
    valid_events = events.filter(~F.col("is_ahead")).drop("is_ahead")
    distinct_events = deduplicate_stream(
        valid_events.withColumn("event_time", utc_instant("hour_start")),
        watermark=("event_time", f"{lateness_hours + 1} hours"),
    ).select(
        "hour_start", F.lit(True).alias("is_sighting"), F.lit(False).alias("is_ahead")
    )
    changes = events.withColumn("is_sighting", F.lit(False)).unionByName(
        distinct_events, allowMissingColumns=True
    )

    def is_closed(max_event_hour: Column) -> Column:
        return F.col("hour_start") <= F.greatest(
            max_event_hour - close_delay, midnight(EPOCH)
        )

    def merge(existing_rows: DataFrame, change_log: DataFrame) -> DataFrame:
        future_rows = change_log.filter("is_ahead").select("sessionid", "ts", "batch")
        replace_partitions(target.companion("ahead"), future_rows, "batch")
        change_log = change_log.filter("NOT is_ahead")
        progress = _event_time_progress(existing_rows, change_log)
        is_late = is_closed(F.col("newest_before"))
        is_counted = F.col("is_sighting") & ~is_late
        is_late_input = ~F.col("is_sighting") & is_late
        rows = change_log.join(F.broadcast(progress), "batch")
        late_rows = rows.filter(is_late_input).select("sessionid", "ts", "batch")
        replace_partitions(target.companion("late"), late_rows, "batch")

        increments = rows.select(
            "hour_start",
            is_counted.cast("long").alias("session_count"),
            is_late_input.cast("long").alias("late_rows"),
        )
        totals = add_up(existing_rows.drop("closed"), increments, ["hour_start"])
        return totals.withColumn(
            "closed", is_closed(progress.agg(F.max("newest")).scalar())
        )

    return MergeFlow(changes, target, merge)


def _event_time_progress(existing_rows: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the max event hour in each ``batch`` (``newest``) and before it (``newest_before``).

    The result has one row per micro-batch since the last merge, plus one for the existing table.
    """
    batches = (
        existing_rows.select(F.lit(-1).alias("batch"), "hour_start")
        .unionByName(change_log.select("batch", "hour_start"))
        .groupBy("batch")
        .agg(F.max("hour_start").alias("newest"))
        .toArrow()
        .sort_by("batch")
    )
    prior_max_hours = [None, *accumulate(batches["newest"].to_pylist(), max)][:-1]
    return change_log.sparkSession.createDataFrame(
        batches.append_column(
            "newest_before", pa.array(prior_max_hours, pa.timestamp("us"))
        ),
        "batch BIGINT, newest TIMESTAMP_NTZ, newest_before TIMESTAMP_NTZ",
    )
