"""Active user, growth and retention metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.analytics.attribution import visit_sort_key
from tallyloft.analytics.sessions import (
    explode_active_days,
    join_sessions,
    session_months,
    user_activity_bitmaps,
)
from tallyloft.functions.dates import month_label, month_of
from tallyloft.functions.numbers import sum_or_zero
from tallyloft.operators.rows import filter_not_null


def monthly_active_users(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Return the exact distinct user count per ``month``. Null timestamps form their own group."""
    return (
        join_sessions(channels, session_months(times))
        .groupBy("month")
        .agg(F.count_distinct("userid").alias("active_users"))
        .withColumn("month", month_label("month"))
    )


def monthly_user_growth(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Compute monthly growth accounting: active, new, retained, returned and lost (churned) users.

    Retained users were also active in the previous month; returned users came back after a longer
    gap. Lost users were active in the previous month but not this one. Every month with any such
    users has a row, up to the last month with a visit. Windows hold one row per calendar month.
    """
    previous_active_month = F.lag("month").over(
        Window.partitionBy("userid").orderBy("month")
    )
    gap = F.col("gap")
    monthly_gap_counts = (
        join_sessions(
            filter_not_null(channels, "userid"),
            session_months(filter_not_null(times, "ts")),
        )
        .select("userid", "month")
        .distinct()
        .select("month", F.months_between("month", previous_active_month).alias("gap"))
        .groupBy("month", "gap")
        .agg(F.count("*").alias("users"))
    )

    def count_users(condition: Column, months_ago: int = 0) -> Column:
        return sum_or_zero(
            F.when(condition & (F.col("ago") == months_ago), F.col("users"))
        )

    return (
        monthly_gap_counts.withColumn("ago", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", "ago").alias("month"))
        .agg(
            count_users(F.lit(True)).alias("active_users"),
            count_users(gap.isNull()).alias("new_users"),
            count_users(gap == 1).alias("retained_users"),
            count_users(gap > 1).alias("returned_users"),
            (count_users(F.lit(True), months_ago=1) - count_users(gap == 1)).alias(
                "lost_users"
            ),
        )
        .withColumn("next_month", F.lead("month").over(Window.orderBy("month")))
        .filter(F.isnotnull("next_month"))
        .drop("next_month")
        .withColumn("month", month_label("month"))
    )


def rolling_active_users(
    channels: DataFrame, times: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct user counts over each trailing window, for every date with a visit.

    Each user is counted once per window via their latest active day, which is carried forward until
    their next one. Active days are aggregated by carry-forward duration and only those counts are
    exploded over later dates, so the per-user work does not grow with the window size.
    """
    max_window_days = max(window_days)
    # One row per user and calendar day bounds the window partition size, even for heavy users.
    next_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    interval_counts = (
        explode_active_days(user_activity_bitmaps(channels, times))
        .select(
            "day",
            F.least(F.datediff(next_day, "day"), F.lit(max_window_days)).alias(
                "stands"
            ),
        )
        .groupBy("day", "stands")
        .agg(F.count("*").alias("users"))
    )
    age, user_count = F.col("age"), F.col("users")
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1))
        )
        .groupBy(F.date_add("day", age).alias("ymd"))
        .agg(
            F.bool_or(age == 0).alias("has_visit"),
            *(
                F.sum(F.when(age < days, user_count)).alias(f"users_{days}d")
                for days in window_days
            ),
        )
        .filter("has_visit")
        .drop("has_visit")
    )


def cohort_retention(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Count active users by cohort (first-visit month and channel) and months since first visit.

    ``retention`` is the active share of the cohort. Both windows hold one row per calendar month.
    """
    monthly_session_starts = (
        filter_not_null(times, "sessionid", "ts")
        .groupBy("sessionid", month_of("ts").alias("month"))
        .agg(F.min("ts").alias("ts"))
    )
    user_window = Window.partitionBy("userid")
    cohort_window = Window.partitionBy("cohort", "first_channel")
    return (
        join_sessions(filter_not_null(channels, "userid"), monthly_session_starts)
        .groupBy("userid", "month")
        .agg(F.min(visit_sort_key("ts")).alias("opening"))
        .select(
            "month",
            F.min("month").over(user_window).alias("cohort"),
            F.min("opening").over(user_window)["channel"].alias("first_channel"),
        )
        .groupBy("cohort", "first_channel", "month")
        .agg(F.count("*").alias("active_users"))
        .select(
            month_label("cohort").alias("cohort_month"),
            "first_channel",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "active_users",
            (F.col("active_users") / F.max("active_users").over(cohort_window)).alias(
                "retention"
            ),
        )
    )
