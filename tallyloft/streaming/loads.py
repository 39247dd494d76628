"""Streaming table loads. Each returns a flow to run with ``catch_up`` or ``follow``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft.operators.conform import conform_to_schema
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.rows import filter_not_null
from tallyloft.plans.forecasts import FORECAST_COLUMNS, FORECAST_KEY, FORECAST_ORDER
from tallyloft.session import get_shuffle_partitions
from tallyloft.sources import csv_bodies, forecasts
from tallyloft.streaming.flows import AppendFlow, Flow, UpsertFlow
from tallyloft.warehouse.partitions import replace_partitions
from tallyloft.warehouse.tables import BucketSpec, Table


def upsert_latest(
    rows: DataFrame, target: Table, primary_key: Sequence[str], order_key: Sequence[str]
) -> Flow:
    """Upsert the latest record per key into an existing ``target``, with no lateness limit.

    Ties are broken by row values, so the result is independent of arrival order. The target table
    is the only state.
    """
    changes = conform_to_schema(rows, target.columns()).select(
        F.struct("*").alias("row")
    )
    return UpsertFlow(
        changes, target, lambda df: df.select("row.*"), primary_key, order_key
    )


def upsert_forecasts(responses: DataFrame, target: Table, zone: str = "UTC") -> Flow:
    """Upsert forecasts into ``target``, recording invalid responses in ``<target>_refused``.

    A missing table is created partitioned by date, so updates rewrite only the affected dates.
    """
    target.create_if_missing(FORECAST_COLUMNS, partitioned_by="forecast_date")

    def process_responses(parsed_responses: DataFrame) -> DataFrame:
        invalid_responses = parsed_responses.filter(~forecasts.is_usable()).drop("days")
        replace_partitions(target.companion("refused"), invalid_responses, "batch")
        return forecasts.explode_forecast_days(parsed_responses, zone)

    parsed_responses = forecasts.parse_responses(responses)
    return UpsertFlow(
        parsed_responses, target, process_responses, FORECAST_KEY, FORECAST_ORDER
    )


def append_staged_files(
    files: DataFrame,
    target: Table,
    columns: str,
    dialect: csv_bodies.Dialect = csv_bodies.Dialect(),
) -> Flow:
    """Load each incoming CSV file exactly once, as ``columns`` plus ``file_id`` and ``line_no``.

    A file with any malformed line is rejected entirely and recorded in ``<target>_refused``.
    """

    def reject_invalid_files(lines: DataFrame, first_batch_id: int) -> DataFrame:
        rejects_table = target.companion("refused")
        batch_ids = replace_partitions(
            rejects_table, csv_bodies.find_rejected_files(lines, "batch"), "batch"
        )
        rejected_files = rejects_table.read().filter(
            F.col("batch").isin([int(batch_id) for batch_id in batch_ids])
        )
        valid_lines = lines.join(rejected_files, ["file_id", "batch"], "anti")
        return valid_lines.select("file_id", "line_no", "row.*")

    lines = csv_bodies.parse_lines(files, StructType.fromDDL(columns), dialect).drop(
        "line"
    )
    return AppendFlow(
        lines, target, f"file_id BIGINT, line_no INT, {columns}", reject_invalid_files
    )


def match_sessions(
    channels: DataFrame, times: DataFrame, target: Table, buckets: int | None = None
) -> Flow:
    """Join ``channels`` and ``times`` on session ID and append the matches, in any arrival order.

    A matching row can be arbitrarily late, so all rows must be retained. Spark's stream-stream join
    would keep them in its state store and process each session in a single task. Instead, they are
    buffered in ``<target>_waiting``, which is bucketed by session so that new rows can be matched
    without shuffling the buffered rows. The join itself can split a skewed session across tasks.
    """
    columns = "sessionid STRING, userid BIGINT, channel STRING, ts TIMESTAMP_NTZ"
    buffer_table = target.companion("waiting")

    def split_by_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            df.filter("is_channel").select("sessionid", "userid", "channel"),
            df.filter("NOT is_channel").select("sessionid", "ts"),
        )

    def join_new_rows(new_rows: DataFrame, first_batch_id: int) -> DataFrame:
        if first_batch_id == 0:
            bucket_spec = BucketSpec(
                ["sessionid"], buckets or get_shuffle_partitions(target.spark)
            )
            buffer_table.create(
                f"{columns}, is_channel BOOLEAN, batch BIGINT", buckets=bucket_spec
            )
        buffered_rows = buffer_table.read()
        # After a restart, some of the new batches may already be buffered.
        (last_buffered_id,) = buffered_rows.agg(
            F.coalesce(F.max("batch"), F.lit(-1))
        ).first()
        old_rows = find_matching_rows(
            buffered_rows.filter(F.col("batch") < first_batch_id),
            new_rows,
            buffer_table.buckets(),
        )
        buffer_table.append(new_rows.filter(F.col("batch") > last_buffered_id))

        (old_channels, old_times), (new_channels, new_times) = split_by_source(
            old_rows
        ), split_by_source(new_rows)
        new_channel_matches = lookup_join(
            new_channels, old_times.unionByName(new_times), "sessionid"
        )
        return new_channel_matches.unionByName(
            lookup_join(old_channels, new_times, "sessionid")
        )

    events = channels.withColumn("is_channel", F.lit(True)).unionByName(
        times.withColumn("is_channel", F.lit(False)), allowMissingColumns=True
    )
    return AppendFlow(
        filter_not_null(events, "sessionid"), target, columns, join_new_rows
    )


def find_matching_rows(
    bucketed_rows: DataFrame, new_rows: DataFrame, buckets: BucketSpec
) -> DataFrame:
    """Semi-join ``bucketed_rows`` with the keys in ``new_rows``, shuffling only the new keys."""
    keys = buckets.distribute(new_rows.select(*buckets.key).distinct())
    return bucketed_rows.join(keys, list(buckets.key), "semi")
