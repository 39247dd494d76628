"""Cross-table consistency checks.

Tables are unioned and counted per key instead of joined, so duplicate keys cannot cause fan-out and
hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.text import named
from tallyloft.operators.rows import union_all, filter_not_null


def check_session_integrity(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count sessions by which tables contain them, and how many would fan out in a join."""
    session_counts = _count_per_table(
        ["sessionid"], in_channels=channels, in_times=times, in_payments=payments
    )
    return (
        filter_not_null(session_counts, "sessionid")
        .groupBy(
            (F.col("in_channels") > 0).alias("has_channel"),
            (F.col("in_times") > 0).alias("has_timestamp"),
            (F.col("in_payments") > 0).alias("has_transaction"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.greatest("in_channels", "in_times") > 1).alias(
                "multiplied_sessions"
            ),
        )
    )


def replica_drift(source: DataFrame, replica: DataFrame, time_column: str) -> DataFrame:
    """Count the replica's missing and extra rows for each date ``ymd``.

    Full rows are compared, including duplicates, so an updated row is both missing and extra.
    """
    count_diff = F.col("_in_source") - F.col("_in_replica")
    return (
        _count_per_table(source.columns, _in_source=source, _in_replica=replica)
        .groupBy(named(time_column).cast("date").alias("ymd"))
        .agg(
            F.sum("_in_source").alias("source_rows"),
            F.sum("_in_replica").alias("replica_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra_rows"),
            F.every(count_diff == 0).alias("in_sync"),
        )
    )


def uncatalogued_channels(channels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the channels in use that are missing from ``catalog``, with their ``sessions`` count.

    ``probably_meant`` is a catalogued channel that differs only in case or surrounding spaces.
    """
    normalized_channel = F.lower(F.trim("channel")).alias("spelling")
    suggestions = catalog.groupBy(normalized_channel).agg(
        F.min("channel").alias("probably_meant")
    )
    return (
        filter_not_null(
            _count_per_table(["channel"], sessions=channels, listed=catalog), "channel"
        )
        .filter(F.col("listed") == 0)
        .select("channel", "sessions", normalized_channel)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def _count_per_table(key: list[str], **tables: DataFrame) -> DataFrame:
    """Count rows per ``key``, with one count column for each table."""
    unioned = union_all(
        df.select(*map(named, key), F.lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    return unioned.groupBy(*map(named, key)).agg(
        *(
            F.count_if(F.col("_table") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )
