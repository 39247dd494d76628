"""Count pairwise co-occurrences of members within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.operators.joins import lookup_join
from tallyloft.operators.rows import filter_not_null
from tallyloft.session import get_shuffle_partitions
from tallyloft.storage import materialize

MEMBERS_PER_BLOCK = 1000


def count_co_occurrences(
    df: DataFrame,
    group_col: str,
    member_col: str,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return (``smaller``, ``greater``, ``groups``) for each pair of members that share a group.

    The output is quadratic in group size, so use this only when the pairs themselves are needed;
    for connectivity alone, use connected components. Duplicates and single-member groups are
    dropped first. Large groups are split into blocks, and each pair of blocks gets its own join
    key, which distributes the group across the cluster.
    """
    members = (
        filter_not_null(df, group_col, member_col)
        .select(group_col, member_col)
        .distinct()
    )
    block_counts = (
        members.groupBy(group_col)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > 1)
        .select(group_col, F.ceil(F.col("_size") / members_per_block).alias("_blocks"))
    )
    blocked_df = materialize(
        lookup_join(members, block_counts, group_col).withColumn(
            "_block", F.pmod(F.xxhash64(member_col), F.col("_blocks"))
        ),
        "shared-groups",
    )
    left_df = blocked_df.select(
        group_col,
        F.col("_block").alias("_low"),
        F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_high"),
        F.col(member_col).alias("_one"),
    )
    right_df = blocked_df.select(
        group_col,
        F.explode(F.sequence(F.lit(0).cast("long"), "_block")).alias("_low"),
        F.col("_block").alias("_high"),
        F.col(member_col).alias("_other"),
    )
    join_keys = [group_col, "_low", "_high"]
    # The join's output is far larger than its input, so set the partition count explicitly.
    return (
        left_df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        .join(right_df, join_keys)
        .filter((F.col("_low") < F.col("_high")) | (F.col("_one") < F.col("_other")))
        .groupBy(
            F.least("_one", "_other").alias("smaller"),
            F.greatest("_one", "_other").alias("greater"),
        )
        .agg(F.count("*").alias("groups"))
    )
