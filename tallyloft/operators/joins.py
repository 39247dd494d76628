"""Skew-tolerant joins between a large DataFrame and a per-key lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.session import get_shuffle_partitions

SALTED_KEYS = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per ``key``, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of a join come
    directly from a shuffle. With ``=``, a lookup table just grouped by the join key keeps its
    partitioning, so the hot key stays in one task. A null-safe join is partitioned differently: the
    small side is reshuffled, and the large side can be split. To prevent null keys from matching,
    filter them out of ``lookup_df``.
    """
    renamed_df = lookup_df.withColumnRenamed(key, "_found_key")
    return df.join(renamed_df, F.col(key).eqNullSafe(F.col("_found_key")), how).drop(
        "_found_key"
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_source_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a salted :func:`lookup_join` for a join key that is known to be skewed.

    AQE detects skew from compressed sizes, which understate hot keys. Here the most frequent keys
    in ``key_source_df``, a cheap-to-scan source of the rows, are salted regardless of size: each of
    their rows gets a salt from its hash, and their lookup rows are replicated for every salt.
    Identical rows get the same salt and are left to AQE.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        key_source_df.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(SALTED_KEYS)
    )
    salt_counts_df = F.broadcast(hot_keys.select(key, F.lit(num_salts).alias("_salts")))
    salts_per_key = F.coalesce("_salts", F.lit(1))

    def add_salted_key(side_df: DataFrame, salt: Column) -> DataFrame:
        salted_df = lookup_join(side_df, salt_counts_df, key, "left").withColumn(
            "_salt", salt
        )
        return salted_df.withColumn("_salted_key", F.struct(key, "_salt")).drop(
            "_salts", "_salt"
        )

    return lookup_join(
        add_salted_key(df, F.pmod(F.hash(*df.columns), salts_per_key)),
        add_salted_key(
            lookup_df, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        ).drop(key),
        "_salted_key",
        how,
    ).drop("_salted_key")
