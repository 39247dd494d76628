"""Revenue and conversion by month, channel and user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.analytics.nps import monthly_nps
from tallyloft.analytics.sessions import (
    with_paid_flag,
    join_sessions,
    session_months,
    session_months_with_revenue,
    session_payments,
    session_spans,
    weighted_sum,
)
from tallyloft.functions.dates import day_of, month_label
from tallyloft.functions.numbers import is_false, is_not_true, percent
from tallyloft.functions.ordering import nulls_last
from tallyloft.operators.joins import salted_lookup_join
from tallyloft.operators.rows import filter_not_null


def monthly_channel_revenue(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate users, paying users, conversion (%) and gross and net revenue by month and channel.

    Sessions missing from ``times`` are excluded. Duplicate channel or timestamp rows multiply the
    session's revenue, as in a plain join. Pre-aggregating by user turns both distinct counts into
    plain counts.
    """
    user_count = F.count("userid")
    paying_user_count = F.count(F.when(F.col("paid"), F.col("userid")))
    return (
        _monthly_revenue(channels, times, payments, "channel", "userid")
        .groupBy("month", "channel")
        .agg(
            user_count.alias("unique_users"),
            paying_user_count.alias("paid_users"),
            percent(paying_user_count, user_count, 2)
            .cast("double")
            .alias("conversion_rate"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "year_month")
        .orderBy(*nulls_last("year_month", "channel"))
    )


def monthly_kpis(
    channels: DataFrame, times: DataFrame, payments: DataFrame, answers: DataFrame
) -> DataFrame:
    """Return active users, net revenue, survey answer count and NPS for each month with data."""
    monthly_usage = (
        _monthly_revenue(channels, filter_not_null(times, "ts"), payments, "userid")
        .groupBy("month")
        .agg(
            F.count("userid").alias("active_users"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    return monthly_usage.join(monthly_nps(answers), "month", "full").select(
        month_label("month").alias("month"),
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
        "net_revenue",
        F.coalesce("answers", F.lit(0)).alias("answers"),
        "nps",
    )


def top_users_by_revenue(
    channels: DataFrame, payments: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` users by gross revenue. Null revenue ranks last."""
    return (
        join_sessions(channels, session_payments(payments))
        .groupBy("userid")
        .agg(F.sum("gross_revenue").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), *nulls_last("userid"))
        .limit(count)
    )


def top_users_per_channel_month(
    channels: DataFrame, times: DataFrame, payments: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` users by gross revenue per month and channel, with their rank.

    Spark also applies the rank limit before the shuffle, so a skewed channel shuffles only
    ``count`` rows from each task.
    """
    session_revenue = session_months(filter_not_null(times, "ts")).join(
        session_payments(filter_not_null(payments, "amount")), "sessionid"
    )
    rank_window = Window.partitionBy("month", "channel").orderBy(
        F.desc("gross_revenue"), "userid"
    )
    return (
        join_sessions(filter_not_null(channels, "userid"), session_revenue)
        .groupBy("month", "channel", "userid")
        .agg(weighted_sum("gross_revenue"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select(
            month_label("month").alias("year_month"),
            "channel",
            "place",
            "userid",
            F.col("gross_revenue").alias("revenue"),
        )
    )


def channel_refund_summary(channels: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare payments where ``refunded`` is false with those where it is not true, per channel.

    The difference between ``false_amount`` and ``not_true_amount`` is the revenue from payments
    whose flag is null.
    """
    measures = {
        "transactions": F.count("*"),
        "false_count": F.count_if(is_false("refunded")),
        "not_true_count": F.count_if(is_not_true("refunded")),
        "false_amount": F.sum(F.when(is_false("refunded"), F.col("amount"))),
        "not_true_amount": F.sum(F.when(is_not_true("refunded"), F.col("amount"))),
    }
    session_totals = (
        filter_not_null(payments, "sessionid")
        .groupBy("sessionid")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        join_sessions(channels, session_totals)
        .groupBy("channel")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def revenue_per_user(channels: DataFrame, payments: DataFrame) -> DataFrame:
    """Return gross ``revenue`` per non-null user with a payment, counting each session once."""
    return (
        join_sessions(filter_not_null(channels, "userid"), session_payments(payments))
        .select("userid", "sessionid", "gross_revenue")
        .distinct()
        .groupBy("userid")
        .agg(F.sum("gross_revenue").alias("revenue"))
    )


def first_purchase_lag(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each user's first visit, first paid visit, and the lag in sessions and days."""
    session_starts = with_paid_flag(
        session_spans(filter_not_null(times, "ts")), payments
    ).select(
        "sessionid",
        "first_ts",
        F.when(F.col("paid"), F.col("first_ts")).alias("paid_ts"),
    )
    user_sessions = (
        filter_not_null(channels, "userid").select("userid", "sessionid").distinct()
    )
    # Both uses of ``visits`` need the same columns, so Spark scans and shuffles the tables once.
    visits = join_sessions(user_sessions, session_starts).drop("sessionid")
    first_visits = visits.groupBy("userid").agg(
        F.min("first_ts").alias("arrival"), F.min("paid_ts").alias("purchase")
    )
    return (
        salted_lookup_join(visits, first_visits, "userid", channels)
        .groupBy("userid")
        .agg(
            F.min("arrival").alias("first_ts"),
            F.min("paid_ts").alias("first_paid_ts"),
            F.sum((F.col("first_ts") < F.col("purchase")).cast("long")).alias(
                "sessions_before"
            ),
        )
        .withColumn(
            "days_to_pay", F.datediff(day_of("first_paid_ts"), day_of("first_ts"))
        )
    )


def _monthly_revenue(
    channels: DataFrame, times: DataFrame, payments: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate ``paid``, ``gross_revenue`` and ``net_revenue`` by month and ``group_cols``."""
    return (
        join_sessions(channels, session_months_with_revenue(times, payments))
        .groupBy("month", *group_cols)
        .agg(
            F.bool_or("paid").alias("paid"),
            weighted_sum("gross_revenue"),
            weighted_sum("net_revenue"),
        )
    )
