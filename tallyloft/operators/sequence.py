"""Skew-tolerant ``row_number`` and ``lag`` for groups that may be too large for one task.

A window sorts each group in a single task. Here rows are range-partitioned by the group and order
columns into similarly sized slices, so a large group spans many slices. Windows then run per group
and slice, and a small table carries each group's state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.functions.ordering import nulls_last, nulls_last_struct
from tallyloft.session import get_shuffle_partitions
from tallyloft.storage import materialize

COPIES_PER_RUN = 100_000


def number_rows(
    rows: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    copies_per_run: int = COPIES_PER_RUN,
    copies: Column | None = None,
) -> DataFrame:
    """Number each group's rows from 1: ``seq`` ascending (nulls last), ``reverse_seq`` in reverse.

    Returns ``group_col``, ``order_cols`` and both row numbers. Range partitioning cannot split
    duplicates, so they are ranked as one weighted row and expanded at the end in runs of
    ``copies_per_run``. For pre-aggregated input, ``copies`` is the count that each row represents.
    """
    if copies is None:
        rows = rows.groupBy(group_col, *order_cols).count()
        copies = F.col("count")
    sliced_df = _slice(
        rows.select(group_col, *order_cols, copies.alias("_copies")),
        group_col,
        order_cols,
    )

    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundaries = (
        sliced_df.groupBy(group_col, "_slice")
        .agg(F.sum("_copies").alias("_in_slice"))
        .withColumn("_before", F.sum("_in_slice").over(preceding_window))
        .withColumn("_total", F.sum("_in_slice").over(group_window))
        .filter(F.col("_in_slice") < F.col("_total"))
    )

    slice_window = Window.partitionBy(group_col, "_slice").orderBy(
        *nulls_last(*order_cols)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_seq = F.coalesce("_before", F.lit(0)) + F.sum("_copies").over(running_window)
    runs = _join_boundaries(sliced_df, boundaries, group_col).select(
        group_col,
        *order_cols,
        (last_seq - F.col("_copies") + 1).alias("_first"),
        last_seq.alias("_last"),
        F.coalesce("_total", F.sum("_copies").over(full_window)).alias("_total"),
    )
    if sliced_df.filter(F.col("_copies") > copies_per_run).count():
        runs = _split_long_runs(runs, copies_per_run)
    return (
        runs.withColumn("seq", F.explode(F.sequence("_first", "_last")))
        .withColumn("reverse_seq", F.col("_total") + 1 - F.col("seq"))
        .select(group_col, *order_cols, "seq", "reverse_seq")
    )


def with_previous(
    rows: DataFrame, group_col: str, order_cols: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with ``value`` from the group's previous row, or null for its first row.

    ``order_cols`` sort ascending with nulls last and must uniquely identify rows within a group.
    """
    sliced_df = _slice(rows, group_col, order_cols)
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    boundaries = (
        sliced_df.groupBy(group_col, "_slice")
        .agg(F.max_by(value, nulls_last_struct(*order_cols)).alias("_closing"))
        .select(
            group_col, "_slice", F.lag("_closing").over(group_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    slice_window = Window.partitionBy(group_col, "_slice").orderBy(
        *nulls_last(*order_cols)
    )
    prev_value = F.when(
        F.row_number().over(slice_window) == 1, F.col("_carried")
    ).otherwise(F.lag(value).over(slice_window))
    return _join_boundaries(sliced_df, boundaries, group_col).select(
        *rows.columns, prev_value.alias(name)
    )


def _slice(rows: DataFrame, group_col: str, order_cols: Sequence[str]) -> DataFrame:
    # Range bounds come from sampling, so materialize to ensure all readers see the same slices.
    partitioned_df = rows.repartitionByRange(*nulls_last(group_col, *order_cols))
    return materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def _join_boundaries(
    sliced_df: DataFrame, boundaries: DataFrame, group_col: str
) -> DataFrame:
    # Safe to broadcast: only a slice's first and last groups can cross a boundary, so
    # ``boundaries`` has at most two rows per shuffle partition, regardless of data size.
    join_key = F.struct(group_col, "_slice")
    keyed_df = boundaries.withColumn("_place", join_key).drop(group_col, "_slice")
    return sliced_df.withColumn("_place", join_key).join(
        F.broadcast(keyed_df), "_place", "left"
    )


def _split_long_runs(runs: DataFrame, length: int) -> DataFrame:
    return (
        runs.withColumn(
            "_first", F.explode(F.sequence("_first", "_last", F.lit(length)))
        )
        .withColumn("_last", F.least("_last", F.col("_first") + length - 1))
        .repartition(get_shuffle_partitions(runs.sparkSession), *runs.columns)
    )
