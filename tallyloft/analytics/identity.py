"""Identity resolution for accounts that share sessions and may belong to one person or device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.analytics.sessions import join_sessions
from tallyloft.operators.components import connected_components
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.pairs import count_co_occurrences
from tallyloft.operators.rows import filter_not_null


def identity_groups(channels: DataFrame) -> DataFrame:
    """Group users by shared sessions; return each user's group id (smallest userid) and group size.

    Each user in a session is linked only to that session's smallest userid. This yields the same
    connected components as linking all pairs, with just one edge per row.
    """
    user_sessions = filter_not_null(channels, "userid")
    shared_sessions = (
        filter_not_null(user_sessions, "sessionid")
        .groupBy("sessionid")
        .agg(F.min("userid").alias("smallest"), F.max("userid").alias("greatest"))
        .filter(F.col("smallest") < F.col("greatest"))
    )
    components = connected_components(
        join_sessions(user_sessions, shared_sessions).select("userid", "smallest")
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    groups = lookup_join(components, component_sizes, "component").withColumnRenamed(
        "node", "userid"
    )
    return (
        user_sessions.select("userid")
        .distinct()
        .join(groups, "userid", "left")
        .select(
            "userid",
            F.coalesce("component", "userid").alias("group_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
        )
    )


def shared_session_pairs(channels: DataFrame) -> DataFrame:
    """Count shared sessions for each pair of accounts with at least one in common."""
    pairs = count_co_occurrences(channels, "sessionid", "userid")
    return pairs.toDF("user_a", "user_b", "shared_sessions")
