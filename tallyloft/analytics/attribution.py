"""First-touch and last-touch attribution.

A user's visits are ordered by timestamp, session and channel, with nulls last. The two tie-breakers
make results deterministic. First and last touches use min/max aggregations rather than a window, so
data skew, such as a shared account with a third of all visits, adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.revenue import revenue_per_user
from tallyloft.analytics.sessions import join_sessions, session_counts, session_spans
from tallyloft.functions.numbers import sum_or_zero
from tallyloft.functions.ordering import nulls_last_struct
from tallyloft.operators.joins import lookup_join, salted_lookup_join
from tallyloft.operators.rows import filter_not_null
from tallyloft.operators.sequence import number_rows

VISIT_ORDER_COLUMNS = ("ts", "sessionid", "channel")


def visit_sort_key(ts_col: str) -> Column:
    """Build a struct that sorts visits by ``ts_col``, session and channel, with nulls last."""
    return nulls_last_struct(ts_col, "sessionid", "channel")


def first_last_channel(
    channels: DataFrame, times: DataFrame, keep_untimed: bool = False
) -> DataFrame:
    """Return the channel of each user's first and last visit.

    Sessions with no row in ``times`` are excluded unless ``keep_untimed`` is set, in which case
    every user is included and those sessions sort last.
    """
    sessions = join_sessions(
        channels, session_spans(times), "left" if keep_untimed else "inner"
    )
    return _aggregate_first_last_channels(sessions, "first_ts", "last_ts")


def user_session_touches(
    channels: DataFrame, times: DataFrame, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each visit with its user's first and last channel, optionally filtered by user."""
    channels = _filter_by_users(channels, user_ids)
    visits = channels.join(times, "sessionid")
    user_touches = _aggregate_first_last_channels(visits, "ts", "ts")
    return salted_lookup_join(
        visits.select("userid", "ts", "channel"), user_touches, "userid", channels
    )


def user_session_sequence(
    channels: DataFrame, times: DataFrame, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Number each user's visits in ascending (``seq``) and descending (``reverse_seq``) order."""
    channel_counts = session_counts(
        _filter_by_users(channels, user_ids), "userid", "channel"
    )
    ts_counts = session_counts(times, "ts")
    visits = channel_counts.withColumnRenamed("copies", "owned").join(
        ts_counts, "sessionid"
    )
    numbered = number_rows(
        visits, "userid", VISIT_ORDER_COLUMNS, copies=F.col("owned") * F.col("copies")
    )
    return numbered.select("userid", "sessionid", "ts", "channel", "seq", "reverse_seq")


def touch_revenue_attribution(
    channels: DataFrame, times: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count each channel's first-touch and last-touch users and sum those users' total revenue."""
    touches = F.array(
        F.struct(
            F.col("first_channel").alias("channel"), F.lit(True).alias("is_first")
        ),
        F.struct(
            F.col("last_channel").alias("channel"), F.lit(False).alias("is_first")
        ),
    )
    is_first = F.col("is_first")
    return (
        first_last_channel(filter_not_null(channels, "userid"), times)
        .join(revenue_per_user(channels, payments), "userid", "left")
        .select("revenue", F.inline(touches))
        .groupBy("channel")
        .agg(
            F.count_if(is_first).alias("first_users"),
            sum_or_zero(F.when(is_first, F.col("revenue"))).alias("first_revenue"),
            F.count_if(~is_first).alias("last_users"),
            sum_or_zero(F.when(~is_first, F.col("revenue"))).alias("last_revenue"),
        )
    )


def attribution_tie_audit(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Find users with multiple channels tied at their first or last timestamp."""
    channel_spans = (
        join_sessions(
            filter_not_null(channels, "userid"),
            session_spans(filter_not_null(times, "ts")),
        )
        .groupBy("userid", "channel")
        .agg(F.min("first_ts").alias("opened"), F.max("last_ts").alias("closed"))
    )
    user_spans = channel_spans.groupBy("userid").agg(
        F.min("opened").alias("first_ts"), F.max("closed").alias("last_ts")
    )
    return (
        lookup_join(channel_spans, user_spans, "userid")
        .groupBy("userid", "first_ts", "last_ts")
        .agg(
            F.count_if(F.col("opened") == F.col("first_ts")).alias("first_candidates"),
            F.count_if(F.col("closed") == F.col("last_ts")).alias("last_candidates"),
        )
        .filter(F.greatest("first_candidates", "last_candidates") > 1)
    )


def _filter_by_users(channels: DataFrame, user_ids: Sequence[int] | None) -> DataFrame:
    return (
        channels
        if user_ids is None
        else channels.filter(F.col("userid").isin(list(user_ids)))
    )


def _aggregate_first_last_channels(
    visits: DataFrame, first_ts_col: str, last_ts_col: str
) -> DataFrame:
    return visits.groupBy("userid").agg(
        F.min(visit_sort_key(first_ts_col))["channel"].alias("first_channel"),
        F.max(visit_sort_key(last_ts_col))["channel"].alias("last_channel"),
    )
