"""Deduplicate records to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.text import named


def keep_latest(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each ``key``.

    Nulls sort lowest, and null keys are grouped together. The remaining columns break ties from
    left to right, so the result never depends on row order. Each task partially aggregates its rows
    before the shuffle, however many versions a key has.
    """
    sort_cols = [*order_cols, *(name for name in df.columns if name not in order_cols)]
    sort_cols = [name for name in sort_cols if name not in key]
    if not sort_cols:
        return df.distinct()
    latest_df = df.groupBy(*map(named, key)).agg(
        F.max(F.struct(*map(named, sort_cols))).alias("_newest")
    )
    return latest_df.select(*map(named, key), "_newest.*").select(
        *map(named, df.columns)
    )


def merge_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    incoming_wins_ties: bool = True,
) -> DataFrame:
    """Apply :func:`keep_latest` across both inputs. Ties on ``order_cols`` default to incoming."""
    # A union of co-partitioned inputs needs no shuffle, but Spark does not detect the matching
    # partitioning if a catalog table comes first.
    combined_df = incoming_df.withColumn(
        "_favoured", F.lit(incoming_wins_ties)
    ).unionByName(existing_df.withColumn("_favoured", F.lit(False)))
    aligned_df = combined_df.select(*map(named, existing_df.columns), "_favoured")
    return keep_latest(aligned_df, key, [*order_cols, "_favoured"]).drop("_favoured")
