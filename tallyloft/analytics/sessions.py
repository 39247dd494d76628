"""Joins and pre-aggregations for the session tables.

Joining the raw tables fans out when a session has multiple rows on both sides. To avoid this,
timestamps and payments are first aggregated by session, with duplicates represented as row counts,
and only that aggregate is joined to the channel rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.dates import day_of, month_of
from tallyloft.functions.numbers import is_false
from tallyloft.functions.ordering import nulls_last_struct
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.rows import filter_not_null

# Two sentinel epoch days that match no month. The sketch fits both plus all months of years 1-9999.
_NO_TIME, _PAYMENT = 2**31 - 1, 2**31 - 2
_CALENDAR_SLOTS = 12 * 9999 + 2


def join_sessions(df: DataFrame, summary: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` to a session aggregate from this module. A null ``sessionid`` never matches."""
    if how == "inner":
        df = filter_not_null(df, "sessionid")
    return lookup_join(df, summary, "sessionid", how)


def session_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count rows by session and ``group_cols``, as ``copies``."""
    return (
        filter_not_null(df, "sessionid")
        .groupBy("sessionid", *group_cols)
        .agg(F.count("*").alias("copies"))
    )


def session_months(times: DataFrame) -> DataFrame:
    """Count timestamp rows by session and ``month``, as ``copies``."""
    return session_counts(times, month_of("ts").alias("month"))


def session_spans(times: DataFrame) -> DataFrame:
    """Return ``first_ts`` and ``last_ts`` per session, ordering null timestamps last."""
    return (
        filter_not_null(times, "sessionid")
        .groupBy("sessionid")
        .agg(
            F.min("ts").alias("first_ts"),
            F.when(F.every(F.isnotnull("ts")), F.max("ts")).alias("last_ts"),
        )
    )


def session_payments(payments: DataFrame) -> DataFrame:
    """Aggregate ``transactions``, ``gross_revenue``, ``net_revenue`` and ``paid`` by session.

    Gross revenue includes refunds. Net revenue includes only amounts where ``refunded`` is false.
    A session is paid if it has a positive amount, refunded or not.
    """
    return (
        filter_not_null(payments, "sessionid")
        .groupBy("sessionid")
        .agg(F.count("*").alias("transactions"), *_revenue_aggregations())
    )


def session_months_with_revenue(times: DataFrame, payments: DataFrame) -> DataFrame:
    """Return :func:`session_months` with session revenue and ``paid``, using a single shuffle.

    Both tables are unioned and aggregated by session. Rows per month are counted in a
    frequent-items sketch with capacity for every calendar month, so the counts are exact.
    """
    unioned = times.select(
        "sessionid",
        F.coalesce(F.unix_date(month_of("ts")), F.lit(_NO_TIME)).alias("slot"),
    ).unionByName(
        payments.withColumn("slot", F.lit(_PAYMENT)), allowMissingColumns=True
    )
    slot_counts = F.expr(
        f"approx_top_k(slot, {_CALENDAR_SLOTS}, {_CALENDAR_SLOTS})"
    ).alias("slots")
    return (
        filter_not_null(unioned, "sessionid")
        .groupBy("sessionid")
        .agg(slot_counts, *_revenue_aggregations())
        .select("*", F.inline("slots").alias("slot", "copies"))
        .filter(F.col("slot") != _PAYMENT)
        .withColumn("month", F.date_from_unix_date(F.nullif("slot", F.lit(_NO_TIME))))
        .drop("slots", "slot")
    )


def with_paid_flag(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Add a non-null ``paid`` flag to a DataFrame with one row per session."""
    flagged = sessions.join(_paid_sessions(payments), "sessionid", "left")
    return flagged.withColumn("paid", F.isnotnull("paid"))


def complete_visits(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return distinct (``sessionid``, ``userid``, ``channel``, ``ts``) rows with a ``paid`` flag.

    Rows with a null in any of these columns are excluded. A session may have any number of
    timestamps, so both joins are written to let Spark split a skewed session across tasks.
    """
    flagged = join_sessions(
        filter_not_null(times, "sessionid", "ts"), _paid_sessions(payments), "left"
    )
    session_times = flagged.select(
        "sessionid", "ts", F.isnotnull("paid").alias("paid")
    ).distinct()
    user_sessions = filter_not_null(channels, "userid", "channel").select(
        "sessionid", "userid", "channel"
    )
    return join_sessions(user_sessions.distinct(), session_times)


def _revenue_aggregations() -> list[Column]:
    return [
        F.sum("amount").alias("gross_revenue"),
        F.sum(F.when(is_false("refunded"), F.col("amount"))).alias("net_revenue"),
        F.bool_or(F.col("amount") > 0).alias("paid"),
    ]


def _paid_sessions(payments: DataFrame) -> DataFrame:
    paid = (
        filter_not_null(payments, "sessionid")
        .filter(F.col("amount") > 0)
        .select("sessionid")
    )
    return paid.distinct().withColumn("paid", F.lit(True))


def user_activity_bitmaps(
    channels: DataFrame, times: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``last_ts`` and a bitmap of active ``days`` by user, ``month`` and ``group_cols``.

    Null users are excluded. With bitmaps, a year-long session has a join fan-out of 12, not 365.
    """
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day_of("ts")) - 1)
    session_bitmaps = (
        filter_not_null(times, "sessionid", "ts")
        .groupBy("sessionid", month_of("ts").alias("month"))
        .agg(F.bit_or(day_bit).alias("days"), F.max("ts").alias("last_ts"))
    )
    return (
        join_sessions(filter_not_null(channels, "userid"), session_bitmaps)
        .groupBy("userid", "month", *group_cols)
        .agg(F.bit_or("days").alias("days"), F.max("last_ts").alias("last_ts"))
    )


def explode_active_days(bitmaps: DataFrame) -> DataFrame:
    """Explode the output of :func:`user_activity_bitmaps` into one row per active ``day``."""
    return (
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.getbit("days", "bit") == 1)
        .withColumn("day", F.date_add("month", "bit"))
    )


def weighted_sum(measure: str) -> Column:
    """Sum ``measure``, weighting each row by its ``copies`` count."""
    return F.sum(F.col(measure) * F.col("copies")).alias(measure)


def session_facts(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one deduplicated row per session, so that duplicate rows cannot inflate revenue.

    Conflicts are resolved by keeping the smallest (``userid``, ``channel``) pair and the latest
    timestamp.
    """
    user_sessions = (
        filter_not_null(channels, "sessionid")
        .groupBy("sessionid")
        .agg(F.min(nulls_last_struct("userid", "channel")).alias("owner"))
    )
    latest_times = (
        filter_not_null(times, "sessionid")
        .groupBy("sessionid")
        .agg(F.max("ts").alias("ts"))
    )
    return (
        user_sessions.join(latest_times, "sessionid", "left")
        .join(session_payments(payments), "sessionid", "left")
        .select(
            "sessionid",
            "owner.userid",
            "owner.channel",
            "ts",
            F.coalesce("transactions", F.lit(0)).alias("transactions"),
            "gross_revenue",
            "net_revenue",
        )
    )
